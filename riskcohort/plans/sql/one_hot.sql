SELECT patient_id, birthyear, CASE WHEN sex = 0 THEN 1 ELSE 0 END AS sex_0,
       CASE WHEN sex = 1 THEN 1 ELSE 0 END AS sex_1 FROM clean_patients
