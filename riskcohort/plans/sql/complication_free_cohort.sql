SELECT population, patient_id FROM complication_free
