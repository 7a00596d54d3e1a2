SELECT patient_id, outcome, onset_year FROM outcome_onset
