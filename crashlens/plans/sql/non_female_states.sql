-- Non-female person rows per driver licence state, largest first.
SELECT DRVR_LIC_STATE_ID, count(*)::BIGINT AS count
FROM primary_person_use WHERE PRSN_GNDR_ID <> 'FEMALE'
GROUP BY DRVR_LIC_STATE_ID
ORDER BY count DESC, DRVR_LIC_STATE_ID ASC NULLS LAST
