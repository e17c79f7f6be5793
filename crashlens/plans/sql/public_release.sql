WITH rows AS (
    SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_GNDR_ID, PRSN_ETHNICITY_ID, DRVR_ZIP, PRSN_INJRY_SEV_ID, PRSN_REST_ID, PRSN_AIRBAG_ID,
        CASE WHEN regexp_full_match(PRSN_AGE, '[0-9]{1,3}') THEN PRSN_AGE::INT // 10 * 10 END AS age_from
    FROM primary_person_use
), people AS (
    SELECT
        CASE WHEN count(DISTINCT PRSN_GNDR_ID) = 1 AND count(PRSN_GNDR_ID) = count(*) THEN max(PRSN_GNDR_ID) END AS gender,
        CASE WHEN count(DISTINCT PRSN_ETHNICITY_ID) = 1 AND count(PRSN_ETHNICITY_ID) = count(*) THEN max(PRSN_ETHNICITY_ID) END AS ethnicity,
        CASE WHEN count(DISTINCT age_from) = 1 AND count(age_from) = count(*) THEN max(age_from) END AS age_from,
        CASE WHEN count(DISTINCT DRVR_ZIP) = 1 AND count(DRVR_ZIP) = count(*) THEN max(DRVR_ZIP) END AS zip,
        CASE WHEN count(DISTINCT PRSN_INJRY_SEV_ID) = 1 AND count(PRSN_INJRY_SEV_ID) = count(*) THEN max(PRSN_INJRY_SEV_ID) END AS injury,
        CASE WHEN count(DISTINCT PRSN_REST_ID) = 1 AND count(PRSN_REST_ID) = count(*) THEN max(PRSN_REST_ID) END AS restraint,
        CASE WHEN count(DISTINCT PRSN_AIRBAG_ID) = 1 AND count(PRSN_AIRBAG_ID) = count(*) THEN max(PRSN_AIRBAG_ID) END AS airbag
    FROM rows GROUP BY CRASH_ID, UNIT_NBR, PRSN_NBR
), whole AS (
    SELECT *, count(*) OVER (PARTITION BY gender, ethnicity, age_from, zip) AS alike FROM people
), cut AS (
    SELECT * EXCLUDE (alike) REPLACE (zip[:3] AS zip), count(*) OVER (PARTITION BY gender, ethnicity, age_from, zip[:3]) AS alike
    FROM whole WHERE alike < 10
), without AS (
    SELECT * EXCLUDE (alike) REPLACE (NULL AS zip), count(*) OVER (PARTITION BY gender, ethnicity, age_from) AS alike FROM cut WHERE alike < 10
)
SELECT gender AS PRSN_GNDR_ID, ethnicity AS PRSN_ETHNICITY_ID, age_from, zip AS DRVR_ZIP, injury AS PRSN_INJRY_SEV_ID,
    restraint AS PRSN_REST_ID, airbag AS PRSN_AIRBAG_ID
FROM (FROM whole WHERE alike >= 10 UNION ALL FROM cut WHERE alike >= 10 UNION ALL FROM without WHERE alike >= 10)
