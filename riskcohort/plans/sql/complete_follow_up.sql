SELECT patient_id, last_year FROM follow_up
