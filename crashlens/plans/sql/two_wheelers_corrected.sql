-- Number of distinct units with a body style containing MOTORCYCLE.
SELECT count(*)::BIGINT AS two_wheeler_units
FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units_use WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE'))
