WITH placed AS (
  SELECT CRASH_ID, coalesce(upper(trim(CNTY_ID, ' ')), 'UNKNOWN') AS county, date_trunc('month', CRASH_DATE)::DATE AS month
  FROM (SELECT * FROM crash_use QUALIFY row_number() OVER (
    PARTITION BY CRASH_ID ORDER BY AMEND_NBR DESC NULLS LAST, CRASH_DATE DESC NULLS LAST, CNTY_ID DESC NULLS LAST) = 1)
  WHERE CRASH_DATE <> DATE '1900-01-01'
), tested AS (
  SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, max(try_cast(PRSN_BAC_TEST_RSLT AS DOUBLE)) AS bac
  FROM primary_person_use WHERE try_cast(PRSN_BAC_TEST_RSLT AS DOUBLE) IS NOT NULL GROUP BY ALL
)
SELECT county, month, count(*)::BIGINT AS tested, quantile_cont(bac, 0.5) AS median, quantile_cont(bac, 0.95) AS p95
FROM tested JOIN placed USING (CRASH_ID)
GROUP BY ROLLUP (county, month)
HAVING count(*) > 0
