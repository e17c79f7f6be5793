-- The ten driver ZIP codes with most person rows.
SELECT DRVR_ZIP, count(*)::BIGINT AS count FROM primary_person_use WHERE DRVR_ZIP IS NOT NULL
GROUP BY DRVR_ZIP ORDER BY count DESC, DRVR_ZIP ASC LIMIT 10
