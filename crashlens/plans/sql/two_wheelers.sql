-- Unit rows whose body style contains MOTORCYCLE (case-sensitive).
SELECT * FROM units_use WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE')
