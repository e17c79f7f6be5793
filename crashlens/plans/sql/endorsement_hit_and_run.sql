-- Per licence endorsement (trimmed, upper-cased, placeholders dropped), distinct hit-and-run units holding it.
SELECT upper(trim(e.DRVR_LIC_ENDORS_ID)) AS DRVR_LIC_ENDORS_ID,
       count(DISTINCT (e.CRASH_ID, e.UNIT_NBR))::BIGINT AS units
FROM endorse_use e JOIN units_use u ON e.CRASH_ID = u.CRASH_ID AND e.UNIT_NBR = u.UNIT_NBR
WHERE u.VEH_HNR_FL = 'Y'
  AND upper(trim(e.DRVR_LIC_ENDORS_ID)) NOT IN ('NONE', 'UNKNOWN', 'NA')
GROUP BY 1
ORDER BY units DESC, DRVR_LIC_ENDORS_ID ASC
