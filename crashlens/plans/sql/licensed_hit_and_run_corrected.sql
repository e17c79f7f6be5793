-- Number of distinct hit-and-run units whose own driver holds a valid licence.
SELECT count(*)::BIGINT AS units FROM (
  SELECT DISTINCT u.CRASH_ID, u.UNIT_NBR FROM units_use u
  WHERE u.VEH_HNR_FL = 'Y' AND EXISTS (
    SELECT 1 FROM primary_person_use p
    WHERE p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
      AND p.PRSN_TYPE_ID IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE')
      AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.'))
)
