SELECT t.patient_id, g.year, v.bmi, v.systolic_bp, v.diastolic_bp,
       CASE WHEN g.year = 2008 THEN t.y END AS y
FROM training_labels t CROSS JOIN range(2003, 2009) g(year)
LEFT JOIN yearly_vitals v ON v.patient_id = t.patient_id AND v.year = g.year
WHERE t.population = 'diabetes' AND t.outcome = 'eyes'
