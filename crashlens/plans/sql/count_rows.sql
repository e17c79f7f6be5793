-- Rows of each of the six crash tables.
SELECT 'units_use' AS "table", count(*)::BIGINT AS rows FROM units_use
UNION ALL SELECT 'primary_person_use', count(*)::BIGINT FROM primary_person_use
UNION ALL SELECT 'charges_use', count(*)::BIGINT FROM charges_use
UNION ALL SELECT 'damages_use', count(*)::BIGINT FROM damages_use
UNION ALL SELECT 'endorse_use', count(*)::BIGINT FROM endorse_use
UNION ALL SELECT 'restrict_use', count(*)::BIGINT FROM restrict_use
