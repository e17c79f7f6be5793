-- Person rows with DEATH_CNT > 2 and unit rows with damage label above DAMAGED 4 in binary order.
SELECT 'death' AS test, CRASH_ID, UNIT_NBR, CAST(DEATH_CNT AS VARCHAR) AS value FROM primary_person_use WHERE DEATH_CNT > 2
UNION ALL
SELECT 'damage', CRASH_ID, UNIT_NBR, VEH_DMAG_SCL_1_ID FROM units_use WHERE VEH_DMAG_SCL_1_ID > 'DAMAGED 4'
