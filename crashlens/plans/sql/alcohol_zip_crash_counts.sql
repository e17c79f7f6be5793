-- Every driver ZIP with its distinct crashes that have an alcohol-related unit driven by a driver from the ZIP.
SELECT p.DRVR_ZIP, count(DISTINCT p.CRASH_ID)::BIGINT AS crashes
FROM primary_person_use p JOIN units_use u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE p.PRSN_TYPE_ID IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE') AND p.DRVR_ZIP IS NOT NULL
  AND (coalesce(contains(u.CONTRIB_FACTR_1_ID, 'ALCOHOL'), false)
    OR coalesce(contains(u.CONTRIB_FACTR_2_ID, 'ALCOHOL'), false)
    OR coalesce(contains(u.CONTRIB_FACTR_P1_ID, 'ALCOHOL'), false))
GROUP BY p.DRVR_ZIP
ORDER BY crashes DESC, p.DRVR_ZIP ASC
