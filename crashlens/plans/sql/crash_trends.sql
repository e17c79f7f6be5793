WITH latest AS (
  SELECT * FROM crash_use
  QUALIFY row_number() OVER (
    PARTITION BY CRASH_ID ORDER BY AMEND_NBR DESC NULLS LAST, CRASH_DATE DESC NULLS LAST, CNTY_ID DESC NULLS LAST) = 1
), dated AS (
  SELECT CRASH_ID, date_trunc('month', CRASH_DATE)::DATE AS month, upper(trim(CNTY_ID)) AS county
  FROM latest WHERE CRASH_DATE IS NOT NULL
), trend AS (
  SELECT month, county, count(*) AS crashes,
    coalesce(sum((SELECT count(DISTINCT (p.UNIT_NBR, p.PRSN_NBR)) FROM primary_person_use p
                  WHERE p.CRASH_ID = d.CRASH_ID AND p.PRSN_INJRY_SEV_ID = 'KILLED')), 0)::BIGINT AS killed,
    count(*) FILTER (CRASH_ID IN (SELECT CRASH_ID FROM units_use WHERE VEH_HNR_FL = 'Y')) AS hit_and_run,
    count(*) FILTER (CRASH_ID IN (SELECT CRASH_ID FROM units_use
      WHERE contains(CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(CONTRIB_FACTR_2_ID, 'ALCOHOL'))) AS alcohol,
    count(*) FILTER (CRASH_ID IN (SELECT CRASH_ID FROM charges_use WHERE contains(CHARGE, 'SPEED'))) AS speeding
  FROM dated d GROUP BY month, county
)
SELECT t.*, t.crashes - b.crashes AS crashes_change
FROM trend t LEFT JOIN trend b ON b.month = t.month - INTERVAL 1 YEAR AND b.county IS NOT DISTINCT FROM t.county
