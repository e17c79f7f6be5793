-- Unit rows with liability insurance and either damage label above DAMAGED 4 (placeholders excluded).
SELECT CRASH_ID, UNIT_NBR, VEH_DMAG_SCL_1_ID, VEH_DMAG_SCL_2_ID FROM units_use
WHERE FIN_RESP_TYPE_ID = 'PROOF OF LIABILITY INSURANCE'
  AND ((VEH_DMAG_SCL_1_ID > 'DAMAGED 4' AND VEH_DMAG_SCL_1_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE'))
    OR (VEH_DMAG_SCL_2_ID > 'DAMAGED 4' AND VEH_DMAG_SCL_2_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE')))
