SELECT patient_id, onset_year, n_readings FROM hba1c_repeated
