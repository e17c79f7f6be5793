-- Every pairing of a hit-and-run unit with a licensed person of the same crash.
SELECT u.CRASH_ID, u.VEH_HNR_FL, p.DRVR_LIC_TYPE_ID
FROM units_use u JOIN primary_person_use p ON u.CRASH_ID = p.CRASH_ID
WHERE u.VEH_HNR_FL = 'Y' AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
