-- The ten colours other than NA with most unit rows.
SELECT VEH_COLOR_ID, count(*)::BIGINT AS count
FROM units_use WHERE VEH_COLOR_ID <> 'NA'
GROUP BY VEH_COLOR_ID
ORDER BY count DESC, VEH_COLOR_ID ASC
LIMIT 10
