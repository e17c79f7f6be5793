WITH placed AS (
  SELECT CRASH_ID, coalesce(upper(trim(CNTY_ID, ' ')), 'UNKNOWN') AS county, date_trunc('month', CRASH_DATE)::DATE AS month
  FROM (SELECT * FROM crash_use QUALIFY row_number() OVER (
    PARTITION BY CRASH_ID ORDER BY AMEND_NBR DESC NULLS LAST, CRASH_DATE DESC NULLS LAST, CNTY_ID DESC NULLS LAST) = 1)
  WHERE CRASH_DATE <> DATE '1900-01-01'
), hurt AS (
  SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, bool_or(PRSN_INJRY_SEV_ID = 'KILLED') AS killed
  FROM primary_person_use WHERE PRSN_INJRY_SEV_ID IN ('KILLED', 'INCAPACITATING INJURY') GROUP BY ALL
), styles AS (
  SELECT CRASH_ID, UNIT_NBR, max(upper(trim(VEH_BODY_STYL_ID, ' '))) AS body_style FROM units_use GROUP BY ALL
)
SELECT county, month, coalesce(body_style, 'UNKNOWN') AS body_style, count(*) FILTER (killed)::BIGINT AS killed, count(*)::BIGINT AS severe
FROM hurt JOIN placed USING (CRASH_ID) LEFT JOIN styles USING (CRASH_ID, UNIT_NBR)
GROUP BY CUBE (county, month, coalesce(body_style, 'UNKNOWN'))
HAVING count(*) > 0
