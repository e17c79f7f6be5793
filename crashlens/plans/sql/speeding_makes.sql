-- Top five makes over all charge x person x unit triples of a crash: speeding charge, licensed person,
-- unit with a top-10 colour and a top-25 non-integer plate state (both ranked over unit rows).
WITH states AS (
  SELECT VEH_LIC_STATE_ID FROM units_use
  WHERE NOT coalesce(regexp_full_match(trim(VEH_LIC_STATE_ID), '[+-]?[0-9]+')
                     AND TRY_CAST(trim(VEH_LIC_STATE_ID) AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)
  GROUP BY VEH_LIC_STATE_ID ORDER BY count(*) DESC, VEH_LIC_STATE_ID ASC NULLS LAST LIMIT 25
), colors AS (
  SELECT VEH_COLOR_ID FROM units_use WHERE VEH_COLOR_ID <> 'NA'
  GROUP BY VEH_COLOR_ID ORDER BY count(*) DESC, VEH_COLOR_ID ASC LIMIT 10
)
SELECT u.VEH_MAKE_ID, count(*)::BIGINT AS count
FROM charges_use c
JOIN primary_person_use p ON c.CRASH_ID = p.CRASH_ID
JOIN units_use u ON c.CRASH_ID = u.CRASH_ID
WHERE contains(c.CHARGE, 'SPEED')
  AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
  AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colors)
  AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM states)
GROUP BY u.VEH_MAKE_ID
ORDER BY count DESC, u.VEH_MAKE_ID ASC NULLS LAST
LIMIT 5
