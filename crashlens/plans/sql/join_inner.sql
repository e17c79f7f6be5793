-- Every (unit row, person row) pairing of a crash.
SELECT u.CRASH_ID, u.UNIT_NBR, p.UNIT_NBR AS PRSN_UNIT_NBR, p.PRSN_NBR, u.VEH_MAKE_ID, p.PRSN_INJRY_SEV_ID
FROM units_use u JOIN primary_person_use p ON u.CRASH_ID = p.CRASH_ID
