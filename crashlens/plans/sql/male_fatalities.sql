-- Person rows of males whose own death count exceeds two.
SELECT * FROM primary_person_use
WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT > 2
