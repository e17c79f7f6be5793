-- Person rows that have a driver ZIP code.
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, DRVR_ZIP FROM primary_person_use WHERE DRVR_ZIP IS NOT NULL
