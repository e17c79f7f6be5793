-- Per crash, the number of charge x person x unit triples of the plain three-way join.
SELECT c.CRASH_ID, count(*)::BIGINT AS triples
FROM charges_use c JOIN primary_person_use p ON c.CRASH_ID = p.CRASH_ID JOIN units_use u ON c.CRASH_ID = u.CRASH_ID
GROUP BY c.CRASH_ID
