-- Top five driver ZIP codes over unit x person pairings of a crash whose unit factor 1 or 2 mentions ALCOHOL.
SELECT p.DRVR_ZIP, count(*)::BIGINT AS count
FROM units_use u JOIN primary_person_use p ON u.CRASH_ID = p.CRASH_ID
WHERE p.DRVR_ZIP IS NOT NULL
  AND (contains(u.CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(u.CONTRIB_FACTR_2_ID, 'ALCOHOL'))
GROUP BY p.DRVR_ZIP
ORDER BY count DESC, p.DRVR_ZIP ASC
LIMIT 5
