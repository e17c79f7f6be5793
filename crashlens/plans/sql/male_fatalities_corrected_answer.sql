-- Number of crashes with more than two distinct killed male persons.
SELECT count(*)::BIGINT AS crashes FROM (
  SELECT CRASH_ID
  FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM primary_person_use
        WHERE PRSN_GNDR_ID = 'MALE' AND PRSN_INJRY_SEV_ID = 'KILLED')
  GROUP BY CRASH_ID HAVING count(*) > 2
)
