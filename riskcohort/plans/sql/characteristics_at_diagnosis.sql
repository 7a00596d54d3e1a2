WITH cases AS (
    SELECT t.population, t.outcome, t.patient_id, o.onset_year FROM training_labels t
    JOIN outcome_onset o ON o.patient_id = t.patient_id AND o.outcome = t.outcome WHERE t.y = 1
),
yearly AS (
    SELECT patient_id, year, 'demographic' AS family, 'bmi' AS feature, bmi AS value FROM yearly_vitals
    UNION ALL SELECT patient_id, year, 'demographic', 'systolic_bp', systolic_bp FROM yearly_vitals
    UNION ALL SELECT patient_id, year, 'demographic', 'diastolic_bp', diastolic_bp FROM yearly_vitals
    UNION ALL SELECT patient_id, year, 'lab', test, avg(test_outcome) FROM clean_labs GROUP BY patient_id, year, test
),
measured AS (
    SELECT c.population, c.outcome, y.family, y.feature, arg_max(y.value, y.year) AS value FROM cases c
    JOIN yearly y ON y.patient_id = c.patient_id AND y.year <= c.onset_year AND y.value IS NOT NULL
    GROUP BY c.population, c.outcome, c.patient_id, y.family, y.feature
    UNION ALL
    SELECT c.population, c.outcome, 'demographic', 'age', c.onset_year - p.birthyear FROM cases c
    JOIN clean_patients p ON p.patient_id = c.patient_id WHERE p.birthyear IS NOT NULL
),
held AS (
    SELECT DISTINCT c.population, c.outcome, c.patient_id, 'diagnosis' AS family, CAST(d.icd9_prefix AS VARCHAR) AS feature
    FROM cases c JOIN clean_diagnoses d ON d.patient_id = c.patient_id AND d.year <= c.onset_year WHERE d.icd9_prefix IS NOT NULL
    UNION ALL
    SELECT DISTINCT c.population, c.outcome, c.patient_id, 'drug', CAST(m.class_id AS VARCHAR)
    FROM cases c JOIN medication_classes m ON m.patient_id = c.patient_id AND m.year = c.onset_year
)
SELECT population, outcome, family, feature, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std, NULL::DOUBLE AS pct
FROM measured GROUP BY ALL
UNION ALL
SELECT h.population, h.outcome, h.family, h.feature, count(*), NULL, NULL,
       100.0 * count(*) / (SELECT count(*) FROM cases c WHERE c.population = h.population AND c.outcome = h.outcome)
FROM held h GROUP BY h.population, h.outcome, h.family, h.feature
