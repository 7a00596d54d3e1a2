SELECT patient_id, year, med FROM clean_medications
