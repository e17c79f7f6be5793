-- Most frequent colour of each body style (NULL style a group) with its count.
WITH counts AS (
  SELECT VEH_BODY_STYL_ID, VEH_COLOR_ID, count(*)::BIGINT AS count FROM units_use
  WHERE VEH_COLOR_ID IS NOT NULL GROUP BY 1, 2
)
SELECT VEH_BODY_STYL_ID, VEH_COLOR_ID, count FROM (
  SELECT *, row_number() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY count DESC, VEH_COLOR_ID ASC) AS rn FROM counts
) WHERE rn = 1
