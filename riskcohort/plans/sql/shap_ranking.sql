WITH v AS (
    SELECT t.outcome, t.patient_id, f.feature,
           CASE f.feature WHEN 'bmi' THEN y.bmi WHEN 'systolic_bp' THEN y.systolic_bp ELSE y.diastolic_bp END AS value
    FROM training_labels t CROSS JOIN (VALUES ('bmi'), ('systolic_bp'), ('diastolic_bp')) f(feature)
    LEFT JOIN yearly_vitals y ON y.patient_id = t.patient_id AND y.year = 2008
    WHERE t.population = 'diabetes'),
s AS (SELECT outcome, feature, coalesce(value - avg(value) OVER (PARTITION BY outcome, feature), 0) AS shap FROM v),
imp AS (SELECT outcome, feature, sum(abs(shap)) AS importance FROM s GROUP BY outcome, feature)
SELECT * FROM (SELECT outcome, feature, importance,
       CAST(row_number() OVER (PARTITION BY outcome ORDER BY importance DESC, feature) AS INTEGER) AS rank FROM imp)
WHERE rank <= 5
