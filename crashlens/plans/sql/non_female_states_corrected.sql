-- Per licence state (placeholders excluded), distinct crashes in which no person is FEMALE.
SELECT DRVR_LIC_STATE_ID, count(DISTINCT CRASH_ID)::BIGINT AS crashes
FROM primary_person_use p
WHERE DRVR_LIC_STATE_ID IS NOT NULL AND DRVR_LIC_STATE_ID NOT IN ('NA', 'Unknown', 'Other')
  AND NOT EXISTS (SELECT 1 FROM primary_person_use f WHERE f.CRASH_ID = p.CRASH_ID AND f.PRSN_GNDR_ID = 'FEMALE')
GROUP BY DRVR_LIC_STATE_ID
ORDER BY crashes DESC, DRVR_LIC_STATE_ID ASC
