-- Per body style, the ethnicity most often paired with it over all unit x person pairings of a crash.
WITH pairs AS (
  SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*) AS n
  FROM units_use u JOIN primary_person_use p ON u.CRASH_ID = p.CRASH_ID
  WHERE u.VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
    AND p.PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN')
  GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY n DESC, PRSN_ETHNICITY_ID ASC) AS rn
  FROM pairs
)
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID FROM ranked WHERE rn = 1 ORDER BY VEH_BODY_STYL_ID
