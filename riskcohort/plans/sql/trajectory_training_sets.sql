WITH readings AS (
    SELECT patient_id, year, event_date AS day, test AS measure, test_outcome AS value FROM clean_labs
    WHERE test IN ('glucose', 'hba1c(%)', 'creatinineserum')
    UNION ALL SELECT patient_id, year, year, 'bmi', bmi FROM clean_vitals WHERE bmi IS NOT NULL
    UNION ALL SELECT patient_id, year, year, 'systolic_bp', systolic_bp FROM clean_vitals WHERE systolic_bp IS NOT NULL
    UNION ALL SELECT patient_id, year, year, 'diastolic_bp', diastolic_bp FROM clean_vitals WHERE diastolic_bp IS NOT NULL
),
measures(measure) AS (VALUES ('bmi'), ('systolic_bp'), ('diastolic_bp'), ('glucose'), ('hba1c(%)'), ('creatinineserum')),
history AS (
    SELECT patient_id, measure, min(value) AS "min", max(value) AS "max", avg(value) AS mean, stddev_samp(value) AS std,
           last(value ORDER BY day ASC NULLS FIRST, value) - first(value ORDER BY day ASC NULLS FIRST, value) AS trend,
           max(value) - min(value) AS trend1,
           avg(value) FILTER (WHERE year = 2008) - avg(value) FILTER (WHERE year = 2006) AS trend2, count(*) AS n
    FROM readings WHERE year <= 2008 GROUP BY ALL
),
latest AS (
    SELECT patient_id, measure, arg_max(value, year) AS value
    FROM (SELECT patient_id, measure, year, avg(value) AS value FROM readings WHERE year <= 2008 GROUP BY ALL) GROUP BY ALL
),
features AS (
    SELECT patient_id, measure AS feature, value FROM latest
    UNION ALL SELECT patient_id, measure || '_min', "min" FROM history UNION ALL SELECT patient_id, measure || '_max', "max" FROM history
    UNION ALL SELECT patient_id, measure || '_mean', mean FROM history UNION ALL SELECT patient_id, measure || '_std', std FROM history
    UNION ALL SELECT patient_id, measure || '_trend', trend FROM history UNION ALL SELECT patient_id, measure || '_trend1', trend1 FROM history
    UNION ALL SELECT patient_id, measure || '_trend2', trend2 FROM history
    UNION ALL SELECT m.patient_id, s.measure || '_n', coalesce(h.n, 0) FROM (SELECT DISTINCT patient_id FROM members) m CROSS JOIN measures s
        LEFT JOIN history h ON h.patient_id = m.patient_id AND h.measure = s.measure
    UNION ALL SELECT patient_id, 'age', 2008 - birthyear FROM clean_patients UNION ALL SELECT patient_id, 'sex', sex FROM clean_patients
    UNION ALL SELECT patient_id, 'years_since_onset', 2008 - onset_year FROM members
    UNION ALL SELECT patient_id, 'smoking', CASE WHEN patient_id IN (
        SELECT patient_id FROM clean_diagnoses WHERE icd9 IN ('305.1', 'V15.82') AND year <= 2008) THEN 1 ELSE 0 END FROM members
),
labelled AS (
    SELECT t.population, t.outcome, t.patient_id, f.feature, f.value, t.y FROM training_labels t
    JOIN features f ON f.patient_id = t.patient_id WHERE f.value IS NOT NULL
),
bounded AS (
    SELECT *, quantile_cont(value, 0.001) OVER w AS low, quantile_cont(value, 0.999) OVER w AS high FROM labelled
    WINDOW w AS (PARTITION BY population, outcome, feature)
)
SELECT population, outcome, patient_id, feature, value, y FROM bounded
WHERE NOT (feature IN (SELECT measure FROM measures) OR regexp_matches(feature, '^(glucose|hba1c\(%\)|creatinineserum)_'))
   OR value BETWEEN low - 1e-9 * abs(low) AND high + 1e-9 * abs(high)
