SELECT patient_id, year, bmi, systolic_bp, diastolic_bp FROM yearly_vitals
