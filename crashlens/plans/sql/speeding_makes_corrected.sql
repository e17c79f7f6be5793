-- Top five makes of distinct units with a speeding charge, a licensed own driver and a row with a
-- top-10 colour (by unit rows) and a top-25 plate state (by charges on the unit).
WITH colors AS (
  SELECT VEH_COLOR_ID FROM units_use WHERE VEH_COLOR_ID <> 'NA'
  GROUP BY VEH_COLOR_ID ORDER BY count(*) DESC, VEH_COLOR_ID ASC LIMIT 10
), states AS (
  SELECT u.VEH_LIC_STATE_ID
  FROM charges_use c JOIN units_use u ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
  WHERE u.VEH_LIC_STATE_ID IS NOT NULL
    AND NOT coalesce(regexp_full_match(trim(u.VEH_LIC_STATE_ID), '[+-]?[0-9]+')
                     AND TRY_CAST(trim(u.VEH_LIC_STATE_ID) AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)
  GROUP BY u.VEH_LIC_STATE_ID ORDER BY count(*) DESC, u.VEH_LIC_STATE_ID ASC LIMIT 25
), qualifying AS (
  SELECT DISTINCT u.CRASH_ID, u.UNIT_NBR FROM units_use u
  WHERE u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colors)
    AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM states)
    AND EXISTS (SELECT 1 FROM charges_use c WHERE c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
                AND contains(c.CHARGE, 'SPEED'))
    AND EXISTS (SELECT 1 FROM primary_person_use p WHERE p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
                AND p.PRSN_TYPE_ID IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE') AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.'))
)
SELECT VEH_MAKE_ID, count(*)::BIGINT AS count FROM (
  SELECT DISTINCT u.CRASH_ID, u.UNIT_NBR, u.VEH_MAKE_ID
  FROM units_use u JOIN qualifying q ON u.CRASH_ID = q.CRASH_ID AND u.UNIT_NBR = q.UNIT_NBR
  WHERE u.VEH_MAKE_ID <> 'NA'
)
GROUP BY VEH_MAKE_ID
ORDER BY count DESC, VEH_MAKE_ID ASC NULLS LAST
LIMIT 5
