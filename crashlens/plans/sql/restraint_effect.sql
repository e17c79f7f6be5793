WITH people AS (
    SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_REST_ID, PRSN_INJRY_SEV_ID
    FROM primary_person_use
    WHERE PRSN_REST_ID NOT IN ('NA', 'UNKNOWN') AND PRSN_INJRY_SEV_ID NOT IN ('NA', 'UNKNOWN')
), counts AS (
    SELECT CRASH_ID, PRSN_REST_ID AS restraint, count(*)::DOUBLE AS n,
        count(*) FILTER (PRSN_INJRY_SEV_ID IN ('KILLED', 'INCAPACITATING INJURY'))::DOUBLE AS severe
    FROM people GROUP BY ALL
), sums AS (
    SELECT w.restraint, count(*) AS crashes,
        sum(w.severe * o.n / (w.n + o.n)) AS r,
        sum(o.severe * w.n / (w.n + o.n)) AS s,
        sum((w.n * o.n * (w.severe + o.severe) - w.severe * o.severe * (w.n + o.n)) / (w.n + o.n) ^ 2) AS v
    FROM counts w JOIN counts o ON w.CRASH_ID = o.CRASH_ID AND o.restraint = 'NONE' AND w.restraint != 'NONE'
    GROUP BY w.restraint
)
SELECT restraint, crashes,
    CASE WHEN s > 0 THEN r / s END AS risk_ratio,
    CASE WHEN r > 0 AND s > 0 THEN r / s * exp(-1.96 * sqrt(v / (r * s))) END AS ci_low,
    CASE WHEN r > 0 AND s > 0 THEN r / s * exp(1.96 * sqrt(v / (r * s))) END AS ci_high
FROM sums
