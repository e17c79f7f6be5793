-- Every (NONE damage note, insured unit damaged above level 4 by label) pairing of a crash.
SELECT d.CRASH_ID, d.DAMAGED_PROPERTY, u.* EXCLUDE (CRASH_ID)
FROM damages_use d JOIN units_use u ON d.CRASH_ID = u.CRASH_ID
WHERE d.DAMAGED_PROPERTY = 'NONE'
  AND u.FIN_RESP_TYPE_ID = 'PROOF OF LIABILITY INSURANCE'
  AND ((u.VEH_DMAG_SCL_1_ID > 'DAMAGED 4' AND u.VEH_DMAG_SCL_1_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE'))
    OR (u.VEH_DMAG_SCL_2_ID > 'DAMAGED 4' AND u.VEH_DMAG_SCL_2_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE')))
