SELECT patient_id, onset_year FROM diabetes_cohort
