SELECT patient_id, min(year) AS onset_year, count(*) AS n_rows
FROM clean_diagnoses WHERE icd9_prefix = 250 GROUP BY patient_id
