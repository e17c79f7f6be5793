-- Top five makes over all unit x person pairings of a crash with a killed person whose airbag did not deploy.
SELECT u.VEH_MAKE_ID, count(*)::BIGINT AS count
FROM units_use u JOIN primary_person_use p ON u.CRASH_ID = p.CRASH_ID
WHERE p.PRSN_INJRY_SEV_ID = 'KILLED' AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED' AND u.VEH_MAKE_ID <> 'NA'
GROUP BY u.VEH_MAKE_ID
ORDER BY count DESC, u.VEH_MAKE_ID ASC NULLS LAST
LIMIT 5
