-- Per licence restriction (trimmed, upper-cased, placeholders dropped), distinct units charged with speeding.
SELECT upper(trim(r.DRVR_LIC_RESTRIC_ID)) AS DRVR_LIC_RESTRIC_ID,
       count(DISTINCT (r.CRASH_ID, r.UNIT_NBR))::BIGINT AS units
FROM restrict_use r JOIN charges_use c ON r.CRASH_ID = c.CRASH_ID AND r.UNIT_NBR = c.UNIT_NBR
WHERE contains(upper(c.CHARGE), 'SPEED')
  AND upper(trim(r.DRVR_LIC_RESTRIC_ID)) NOT IN ('NONE', 'UNKNOWN', 'NA')
GROUP BY 1
ORDER BY units DESC, DRVR_LIC_RESTRIC_ID ASC
