-- Crashes with more than two distinct killed male persons.
SELECT CRASH_ID, count(*)::BIGINT AS killed_males
FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM primary_person_use
      WHERE PRSN_GNDR_ID = 'MALE' AND PRSN_INJRY_SEV_ID = 'KILLED')
GROUP BY CRASH_ID HAVING count(*) > 2
ORDER BY CRASH_ID
