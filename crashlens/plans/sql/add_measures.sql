-- Injuries plus deaths of each unit row.
SELECT CRASH_ID, UNIT_NBR, TOT_INJRY_CNT::BIGINT + DEATH_CNT::BIGINT AS casualties FROM units_use
