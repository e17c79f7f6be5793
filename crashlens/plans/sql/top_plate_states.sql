-- The 25 non-integer plate states (NULL a value) with most unit rows.
SELECT VEH_LIC_STATE_ID, count(*)::BIGINT AS count
FROM units_use
WHERE NOT coalesce(regexp_full_match(trim(VEH_LIC_STATE_ID), '[+-]?[0-9]+')
                   AND TRY_CAST(trim(VEH_LIC_STATE_ID) AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)
GROUP BY VEH_LIC_STATE_ID
ORDER BY count DESC, VEH_LIC_STATE_ID ASC NULLS LAST
LIMIT 25
