-- Number of unit rows whose body style contains MOTORCYCLE.
SELECT count(*)::BIGINT AS count FROM units_use WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE')
