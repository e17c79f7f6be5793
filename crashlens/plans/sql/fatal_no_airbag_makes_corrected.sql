-- Top five makes of distinct units whose own driver was killed with the airbag not deployed.
SELECT VEH_MAKE_ID, count(*)::BIGINT AS count
FROM (
  SELECT DISTINCT u.CRASH_ID, u.UNIT_NBR, u.VEH_MAKE_ID FROM units_use u
  WHERE u.VEH_MAKE_ID <> 'NA' AND EXISTS (
    SELECT 1 FROM primary_person_use p
    WHERE p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
      AND p.PRSN_TYPE_ID IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE')
      AND p.PRSN_INJRY_SEV_ID = 'KILLED' AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED')
)
GROUP BY VEH_MAKE_ID
ORDER BY count DESC, VEH_MAKE_ID ASC NULLS LAST
LIMIT 5
