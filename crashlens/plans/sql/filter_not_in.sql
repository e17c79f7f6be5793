-- Unit rows with a reported body style.
SELECT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID FROM units_use
WHERE VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
