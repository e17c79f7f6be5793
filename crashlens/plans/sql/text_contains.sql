-- Charge rows whose text contains SPEED (case-sensitive).
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, CHARGE FROM charges_use WHERE contains(CHARGE, 'SPEED')
