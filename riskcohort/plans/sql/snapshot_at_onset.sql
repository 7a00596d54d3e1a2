SELECT t.outcome, t.patient_id, o.onset_year, o.onset_year - p.birthyear AS age, v.bmi, v.systolic_bp, v.diastolic_bp
FROM training_labels t JOIN outcome_onset o ON o.patient_id = t.patient_id AND o.outcome = t.outcome
JOIN yearly_vitals v ON v.patient_id = t.patient_id AND v.year = o.onset_year
LEFT JOIN clean_patients p ON p.patient_id = t.patient_id
WHERE t.population = 'diabetes' AND t.y = 1
