-- Total injuries plus deaths (unit columns 36 and 37) of each unit row.
SELECT CRASH_ID, UNIT_NBR, VEH_MAKE_ID, TOT_INJRY_CNT::BIGINT + DEATH_CNT::BIGINT AS TOTAL_CASUALTIES_COUNT FROM units_use
