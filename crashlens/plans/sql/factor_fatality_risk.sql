WITH crash AS (
  SELECT CRASH_ID, CRASH_ID IN (SELECT CRASH_ID FROM primary_person_use WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS fatal
  FROM (SELECT DISTINCT CRASH_ID FROM units_use)
), factor AS (
  SELECT DISTINCT CRASH_ID, upper(trim(f)) AS f
  FROM (SELECT CRASH_ID, unnest([CONTRIB_FACTR_1_ID, CONTRIB_FACTR_2_ID, CONTRIB_FACTR_P1_ID]) AS f FROM units_use)
  WHERE upper(trim(f)) NOT IN ('', 'NA', 'NONE', 'UNKNOWN')
), present AS (
  SELECT CRASH_ID, f AS factor_1, NULL AS factor_2 FROM factor
  UNION ALL
  SELECT x.CRASH_ID, x.f, y.f FROM factor x JOIN factor y ON x.CRASH_ID = y.CRASH_ID AND x.f < y.f
), counted AS (
  SELECT factor_1, factor_2, count(*) AS n, count(*) FILTER (fatal) AS a,
    (SELECT count(*) FROM crash) - count(*) AS m, (SELECT count(*) FROM crash WHERE fatal) - count(*) FILTER (fatal) AS b
  FROM present JOIN crash USING (CRASH_ID) GROUP BY factor_1, factor_2
), rated AS (
  SELECT *, CASE WHEN b > 0 THEN (a / n) / (b / m) END AS risk_ratio,
    CASE WHEN a > 0 AND b > 0 THEN 1.96 * sqrt(1 / a - 1 / n + 1 / b - 1 / m) END AS spread
  FROM counted
)
SELECT factor_1, factor_2, n AS crashes, a AS fatal_crashes, risk_ratio,
  risk_ratio * exp(-spread) AS ci_low, risk_ratio * exp(spread) AS ci_high
FROM rated
