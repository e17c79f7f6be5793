-- Makes ranked third to fifth by summed injuries plus deaths (NULL if either count is NULL).
SELECT VEH_MAKE_ID, sum(TOT_INJRY_CNT::BIGINT + DEATH_CNT::BIGINT)::BIGINT AS TOTAL_CASUALTIES_COUNT_AGG
FROM units_use WHERE VEH_MAKE_ID <> 'NA'
GROUP BY VEH_MAKE_ID
ORDER BY TOTAL_CASUALTIES_COUNT_AGG DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST
LIMIT 3 OFFSET 2
