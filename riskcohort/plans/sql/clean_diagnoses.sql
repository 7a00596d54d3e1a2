SELECT patient_id, year, icd9, icd9_prefix, icd9_bucket FROM clean_diagnoses
