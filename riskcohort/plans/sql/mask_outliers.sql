WITH rows AS (
    SELECT patient_id, test AS feature, avg(test_outcome) AS value FROM clean_labs WHERE year = 2008 GROUP BY patient_id, test
    UNION ALL SELECT patient_id, 'bmi', bmi FROM yearly_vitals WHERE year = 2008 AND bmi IS NOT NULL
    UNION ALL SELECT patient_id, 'systolic_bp', systolic_bp FROM yearly_vitals WHERE year = 2008 AND systolic_bp IS NOT NULL
    UNION ALL SELECT patient_id, 'diastolic_bp', diastolic_bp FROM yearly_vitals WHERE year = 2008 AND diastolic_bp IS NOT NULL),
b AS (SELECT feature, quantile_cont(value, 0.001) AS lower, quantile_cont(value, 0.999) AS upper FROM rows GROUP BY feature)
SELECT r.patient_id, r.feature, CASE WHEN r.value BETWEEN b.lower AND b.upper THEN r.value END AS value, b.lower, b.upper
FROM rows r JOIN b USING (feature)
