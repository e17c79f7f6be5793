SELECT 'units_use' AS "table", 'repeated' AS problem,
  (SELECT count(*) FROM units_use) - (SELECT count(*) FROM (SELECT DISTINCT * FROM units_use)) AS "rows"
UNION ALL
SELECT 'primary_person_use' AS "table", 'repeated' AS problem,
  (SELECT count(*) FROM primary_person_use) - (SELECT count(*) FROM (SELECT DISTINCT * FROM primary_person_use)) AS "rows"
UNION ALL
SELECT 'charges_use' AS "table", 'repeated' AS problem,
  (SELECT count(*) FROM charges_use) - (SELECT count(*) FROM (SELECT DISTINCT * FROM charges_use)) AS "rows"
UNION ALL
SELECT 'damages_use' AS "table", 'repeated' AS problem,
  (SELECT count(*) FROM damages_use) - (SELECT count(*) FROM (SELECT DISTINCT * FROM damages_use)) AS "rows"
UNION ALL
SELECT 'endorse_use' AS "table", 'repeated' AS problem,
  (SELECT count(*) FROM endorse_use) - (SELECT count(*) FROM (SELECT DISTINCT * FROM endorse_use)) AS "rows"
UNION ALL
SELECT 'restrict_use' AS "table", 'repeated' AS problem,
  (SELECT count(*) FROM restrict_use) - (SELECT count(*) FROM (SELECT DISTINCT * FROM restrict_use)) AS "rows"
UNION ALL
SELECT 'crash_use' AS "table", 'repeated' AS problem,
  (SELECT count(*) FROM crash_use) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crash_use)) AS "rows"
UNION ALL
SELECT 'units_use', 'conflicting', (SELECT coalesce(sum(n), 0)::BIGINT FROM (
  SELECT count(*) AS n FROM units_use x GROUP BY CRASH_ID, UNIT_NBR HAVING count(DISTINCT x::VARCHAR) > 1))
UNION ALL
SELECT 'primary_person_use', 'conflicting', (SELECT coalesce(sum(n), 0)::BIGINT FROM (
  SELECT count(*) AS n FROM primary_person_use x GROUP BY CRASH_ID, UNIT_NBR, PRSN_NBR HAVING count(DISTINCT x::VARCHAR) > 1))
UNION ALL
SELECT 'crash_use', 'conflicting', (SELECT coalesce(sum(n), 0)::BIGINT FROM (
  SELECT count(*) AS n FROM crash_use x GROUP BY CRASH_ID, AMEND_NBR HAVING count(DISTINCT x::VARCHAR) > 1))
UNION ALL
SELECT 'primary_person_use', 'no_unit', (SELECT count(*) FROM primary_person_use x WHERE NOT EXISTS (
  SELECT 1 FROM units_use u WHERE u.CRASH_ID = x.CRASH_ID AND u.UNIT_NBR = x.UNIT_NBR))
UNION ALL
SELECT 'charges_use', 'no_unit', (SELECT count(*) FROM charges_use x WHERE NOT EXISTS (
  SELECT 1 FROM units_use u WHERE u.CRASH_ID = x.CRASH_ID AND u.UNIT_NBR = x.UNIT_NBR))
UNION ALL
SELECT 'endorse_use', 'no_unit', (SELECT count(*) FROM endorse_use x WHERE NOT EXISTS (
  SELECT 1 FROM units_use u WHERE u.CRASH_ID = x.CRASH_ID AND u.UNIT_NBR = x.UNIT_NBR))
UNION ALL
SELECT 'restrict_use', 'no_unit', (SELECT count(*) FROM restrict_use x WHERE NOT EXISTS (
  SELECT 1 FROM units_use u WHERE u.CRASH_ID = x.CRASH_ID AND u.UNIT_NBR = x.UNIT_NBR))
UNION ALL
SELECT 'charges_use', 'no_person', (SELECT count(*) FROM charges_use x WHERE NOT EXISTS (
  SELECT 1 FROM primary_person_use p WHERE p.CRASH_ID = x.CRASH_ID AND p.UNIT_NBR = x.UNIT_NBR AND p.PRSN_NBR = x.PRSN_NBR))
UNION ALL
SELECT 'damages_use', 'no_crash', (SELECT count(*) FROM damages_use x WHERE NOT EXISTS (
  SELECT 1 FROM units_use u WHERE u.CRASH_ID = x.CRASH_ID))
UNION ALL
SELECT 'crash_use', 'no_crash', (SELECT count(*) FROM crash_use x WHERE NOT EXISTS (
  SELECT 1 FROM units_use u WHERE u.CRASH_ID = x.CRASH_ID))
