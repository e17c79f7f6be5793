-- The plate state (NULL a group) with most unit rows.
SELECT VEH_LIC_STATE_ID, count(*)::BIGINT AS count FROM units_use
GROUP BY VEH_LIC_STATE_ID ORDER BY count DESC, VEH_LIC_STATE_ID ASC NULLS LAST LIMIT 1
