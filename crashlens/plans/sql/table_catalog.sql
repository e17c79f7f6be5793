-- Rows and declared columns of the table each configuration name opens.
SELECT 'Units' AS name, 'units_use' AS "table", count(*)::BIGINT AS rows, 37 AS columns FROM units_use
UNION ALL SELECT 'Primary_Person', 'primary_person_use', count(*)::BIGINT, 32 FROM primary_person_use
UNION ALL SELECT 'Charges', 'charges_use', count(*)::BIGINT, 5 FROM charges_use
UNION ALL SELECT 'Damages', 'damages_use', count(*)::BIGINT, 2 FROM damages_use
UNION ALL SELECT 'Endorse', 'endorse_use', count(*)::BIGINT, 3 FROM endorse_use
UNION ALL SELECT 'Restrict', 'restrict_use', count(*)::BIGINT, 3 FROM restrict_use
