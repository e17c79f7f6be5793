-- Distinct crashes with units but no damage note.
SELECT CRASH_ID FROM units_use EXCEPT SELECT CRASH_ID FROM damages_use
