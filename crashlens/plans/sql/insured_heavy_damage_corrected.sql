-- Distinct insured crashes with a numeric damage level above four and no damaged property noted.
SELECT DISTINCT u.CRASH_ID FROM units_use u
WHERE u.FIN_RESP_TYPE_ID = 'PROOF OF LIABILITY INSURANCE'
  AND (coalesce(TRY_CAST(regexp_extract(u.VEH_DMAG_SCL_1_ID, '^DAMAGED ([0-9]+)', 1) AS BIGINT) > 4, false)
    OR coalesce(TRY_CAST(regexp_extract(u.VEH_DMAG_SCL_2_ID, '^DAMAGED ([0-9]+)', 1) AS BIGINT) > 4, false))
  AND NOT EXISTS (SELECT 1 FROM damages_use d WHERE d.CRASH_ID = u.CRASH_ID
                  AND d.DAMAGED_PROPERTY IS NOT NULL AND d.DAMAGED_PROPERTY <> 'NONE')
ORDER BY u.CRASH_ID
