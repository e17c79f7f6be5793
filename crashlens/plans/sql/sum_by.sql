-- Deaths per make over unit rows, NULLs skipped.
SELECT VEH_MAKE_ID, sum(DEATH_CNT)::BIGINT AS deaths FROM units_use GROUP BY VEH_MAKE_ID
