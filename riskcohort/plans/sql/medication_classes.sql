SELECT patient_id, year, med, drug_id, class_id FROM medication_classes
