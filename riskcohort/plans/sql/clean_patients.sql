SELECT patient_id, birthyear, sex FROM clean_patients
