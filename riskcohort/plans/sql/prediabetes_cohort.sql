SELECT patient_id, onset_year FROM prediabetes_cohort
