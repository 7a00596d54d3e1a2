WITH days AS (
    SELECT DISTINCT text, CAST(substr(text, 1, 8) AS INTEGER) AS date FROM (
        SELECT sampled_on AS text FROM lab_results UNION SELECT measured_on FROM bmi_readings UNION SELECT measured_on FROM bp_readings
        UNION SELECT recorded_on FROM diagnosis_events UNION SELECT dispensed_on FROM medication_orders)
    WHERE regexp_matches(substr(text, 1, 8), '^[0-9]{8}$') AND try_strptime(substr(text, 1, 8), '%Y%m%d') IS NOT NULL
),
lab_days AS (
    SELECT patient_id, date, 'lab_' || translate(lower(test_name), ''' ', '') AS feature, result_value AS value
    FROM lab_results JOIN days ON text = sampled_on WHERE test_name IS NOT NULL AND result_value IS NOT NULL AND result_value <> 0
),
vital_days AS (
    SELECT patient_id, date, 'bmi' AS feature, bmi AS value FROM bmi_readings JOIN days ON text = measured_on
    UNION ALL SELECT patient_id, date, 'systolic_bp', systolic_bp FROM bp_readings JOIN days ON text = measured_on
    UNION ALL SELECT patient_id, date, 'diastolic_bp', diastolic_bp FROM bp_readings JOIN days ON text = measured_on
),
-- The yearly cleaning steps keep one row per distinct raw text, so codes and drug words are looked up by it.
code_days AS (
    SELECT e.patient_id, date, split_part(CASE WHEN replace(icd9_code, ' ', '') = '907.O' THEN '907.0' ELSE replace(icd9_code, ' ', '') END, '.', 1) AS prefix
    FROM diagnosis_events e JOIN days ON text = recorded_on WHERE regexp_matches(icd9_code, '^[0-9]')
),
code_flags AS (
    SELECT c.patient_id, c.date, c.prefix, d.icd9_bucket FROM code_days c
    JOIN (SELECT DISTINCT icd9_prefix, icd9_bucket FROM clean_diagnoses) d ON d.icd9_prefix = TRY_CAST(c.prefix AS INTEGER)
),
drug_days AS (
    SELECT o.patient_id, date, m.class_id FROM medication_orders o JOIN days ON text = dispensed_on
    JOIN (SELECT DISTINCT drug_name, class_id FROM drug_names n JOIN drug_class_map c ON c.drug_id = n.drug_id) m
      ON m.drug_name = list_filter(list_transform(list_filter(regexp_split_to_array(o.drug_text, '\s+'),
             lambda w: NOT regexp_matches(w, '^[0-9]')), lambda w: replace(lower(w), '.', '')), lambda w: w <> '')[1]
    WHERE NOT regexp_matches(o.drug_text, '[^\x00-\x7F]')
),
seen AS (
    SELECT patient_id, date FROM lab_days UNION SELECT patient_id, date FROM vital_days
    UNION SELECT patient_id, date FROM code_days UNION SELECT patient_id, date FROM drug_days
),
panel_dates AS (
    SELECT patient_id, date FROM seen WHERE patient_id IN (SELECT patient_id FROM diabetes_cohort)
    UNION SELECT patient_id, 20081231 FROM diabetes_cohort
    WHERE patient_id NOT IN (SELECT patient_id FROM seen WHERE date // 10000 = 2008)
),
daily AS (
    SELECT patient_id, date, feature, avg(value) AS value FROM (SELECT * FROM lab_days UNION ALL SELECT * FROM vital_days)
    WHERE value IS NOT NULL GROUP BY ALL
)
SELECT p.patient_id, p.date, v.feature, arg_max(v.value, v.date) AS value
FROM panel_dates p JOIN daily v ON v.patient_id = p.patient_id AND v.date <= p.date GROUP BY ALL
UNION ALL SELECT DISTINCT p.patient_id, p.date, 'dx_' || CAST(CAST(prefix AS INTEGER) AS VARCHAR), 1 FROM panel_dates p JOIN code_flags c USING (patient_id, date)
UNION ALL SELECT DISTINCT p.patient_id, p.date, 'dx_chapter_' || icd9_bucket, 1 FROM panel_dates p JOIN code_flags c USING (patient_id, date)
UNION ALL SELECT DISTINCT p.patient_id, p.date, 'med_' || class_id, 1 FROM panel_dates p JOIN drug_days d USING (patient_id, date)
UNION ALL SELECT patient_id, date, 'age', date // 10000 - birthyear FROM panel_dates JOIN clean_patients USING (patient_id) WHERE birthyear IS NOT NULL
UNION ALL SELECT patient_id, date, 'sex', sex FROM panel_dates JOIN clean_patients USING (patient_id) WHERE sex IS NOT NULL
