-- Every make (not NA, not NULL) with its casualty total and rank.
WITH totals AS (
  SELECT VEH_MAKE_ID, sum(TOT_INJRY_CNT::BIGINT + DEATH_CNT::BIGINT)::BIGINT AS TOTAL_CASUALTIES_COUNT_AGG
  FROM units_use WHERE VEH_MAKE_ID <> 'NA' GROUP BY VEH_MAKE_ID
)
SELECT VEH_MAKE_ID, TOTAL_CASUALTIES_COUNT_AGG,
       CAST(row_number() OVER (ORDER BY TOTAL_CASUALTIES_COUNT_AGG DESC NULLS LAST, VEH_MAKE_ID ASC) AS INTEGER) AS rank
FROM totals
ORDER BY rank
