-- Plate-state values that are not 32-bit integers (NULL included) with their unit row counts.
SELECT VEH_LIC_STATE_ID, count(*)::BIGINT AS count FROM units_use
WHERE NOT coalesce(regexp_full_match(trim(VEH_LIC_STATE_ID), '[+-]?[0-9]+')
                   AND TRY_CAST(trim(VEH_LIC_STATE_ID) AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)
GROUP BY VEH_LIC_STATE_ID
