WITH measured_values AS (
    SELECT patient_id, year, test AS measure, avg(test_outcome) AS value FROM clean_labs GROUP BY ALL
    UNION ALL SELECT patient_id, year, 'bmi', bmi FROM yearly_vitals
    UNION ALL SELECT patient_id, year, 'systolic_bp', systolic_bp FROM yearly_vitals
    UNION ALL SELECT patient_id, year, 'diastolic_bp', diastolic_bp FROM yearly_vitals
),
labelled AS (
    SELECT t.population, t.outcome, t.patient_id, t.y, p.sex, p.birthyear, oo.onset_year
    FROM training_labels t JOIN clean_patients p ON p.patient_id = t.patient_id
    LEFT JOIN outcome_onset oo ON oo.patient_id = t.patient_id AND oo.outcome = t.outcome
),
compared AS (
    SELECT c.population, c.outcome, c.patient_id, v.measure, c.onset_year - v.year AS years_before,
           v.value, avg(w.value) AS control
    FROM labelled c JOIN measured_values v ON v.patient_id = c.patient_id AND c.onset_year - v.year BETWEEN 0 AND 5
    JOIN labelled k ON k.population = c.population AND k.outcome = c.outcome AND k.sex = c.sex
                   AND abs(k.birthyear - c.birthyear) <= 2 AND k.y = 0
    JOIN measured_values w ON w.patient_id = k.patient_id AND w.year = v.year AND w.measure = v.measure
    WHERE c.y = 1 AND v.value IS NOT NULL AND w.value IS NOT NULL
    GROUP BY ALL
)
SELECT population, outcome, measure, years_before, count(*) AS n_cases, avg(value) AS case_mean,
       avg(control) AS control_mean, stddev_samp(value - control) AS std_difference
FROM compared GROUP BY ALL
