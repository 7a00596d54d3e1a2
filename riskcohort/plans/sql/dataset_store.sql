SELECT population, outcome, patient_id, y FROM training_labels
