-- Crash id and hit-and-run flag of every unit row.
SELECT CRASH_ID, VEH_HNR_FL AS hit_and_run FROM units_use
