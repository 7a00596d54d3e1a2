SELECT patient_id, year, bmi, systolic_bp, diastolic_bp, birthyear, sex FROM clean_vitals
