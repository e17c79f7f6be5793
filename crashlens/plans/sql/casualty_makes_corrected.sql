-- Makes ranked third to fifth by injuries plus deaths, a NULL count counting as zero.
SELECT VEH_MAKE_ID, sum(coalesce(TOT_INJRY_CNT, 0)::BIGINT + coalesce(DEATH_CNT, 0)::BIGINT)::BIGINT AS TOTAL_CASUALTIES_COUNT_AGG
FROM units_use WHERE VEH_MAKE_ID <> 'NA'
GROUP BY VEH_MAKE_ID
ORDER BY TOTAL_CASUALTIES_COUNT_AGG DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST
LIMIT 3 OFFSET 2
