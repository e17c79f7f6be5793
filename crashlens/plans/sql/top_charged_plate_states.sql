-- The 25 non-integer, non-NULL plate states with most charges joined to their unit.
SELECT u.VEH_LIC_STATE_ID, count(*)::BIGINT AS charges
FROM charges_use c JOIN units_use u ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
WHERE u.VEH_LIC_STATE_ID IS NOT NULL
  AND NOT coalesce(regexp_full_match(trim(u.VEH_LIC_STATE_ID), '[+-]?[0-9]+')
                   AND TRY_CAST(trim(u.VEH_LIC_STATE_ID) AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)
GROUP BY u.VEH_LIC_STATE_ID
ORDER BY charges DESC, u.VEH_LIC_STATE_ID ASC
LIMIT 25
