-- Person rows per (licence state, gender), NULL a group.
SELECT DRVR_LIC_STATE_ID, PRSN_GNDR_ID, count(*)::BIGINT AS count
FROM primary_person_use GROUP BY DRVR_LIC_STATE_ID, PRSN_GNDR_ID
