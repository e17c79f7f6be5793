-- Person rows with gender equal to MALE and rows with gender unequal to FEMALE.
SELECT 'eq' AS test, CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_GNDR_ID FROM primary_person_use WHERE PRSN_GNDR_ID = 'MALE'
UNION ALL
SELECT 'ne', CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_GNDR_ID FROM primary_person_use WHERE PRSN_GNDR_ID <> 'FEMALE'
