-- The licence state with the most non-female person rows.
SELECT DRVR_LIC_STATE_ID FROM (
  SELECT DRVR_LIC_STATE_ID, count(*) AS n
  FROM primary_person_use WHERE PRSN_GNDR_ID <> 'FEMALE'
  GROUP BY DRVR_LIC_STATE_ID
  ORDER BY n DESC, DRVR_LIC_STATE_ID ASC NULLS LAST
  LIMIT 1
)
