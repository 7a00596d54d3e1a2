-- Cleaned tables, cohorts and labels of the diabetes study preset, as DuckDB
-- common table expressions over the raw extracts. Each query file below is a
-- final SELECT that follows this block.
WITH
patient_rows AS (
    SELECT patient_id, birth_date, sex_code, sex_code - 1 AS sex,
           CASE WHEN regexp_matches(substr(birth_date, 1, 4), '^[0-9]{4}$')
                THEN CAST(substr(birth_date, 1, 4) AS INTEGER) END AS birthyear
    FROM demographics
),
clean_patients AS (
    SELECT patient_id,
           first(birthyear ORDER BY birth_date ASC NULLS LAST, sex_code ASC NULLS LAST)
               FILTER (WHERE birthyear IS NOT NULL) AS birthyear,
           first(sex ORDER BY birth_date ASC NULLS LAST, sex_code ASC NULLS LAST)
               FILTER (WHERE sex IS NOT NULL) AS sex
    FROM patient_rows GROUP BY patient_id
),
bmi_rows AS (
    SELECT patient_id, TRY_CAST(substr(measured_on, 1, 4) AS INTEGER) AS year, bmi
    FROM bmi_readings WHERE TRY_CAST(substr(measured_on, 1, 4) AS INTEGER) IS NOT NULL
),
bp_rows AS (
    SELECT patient_id, TRY_CAST(substr(measured_on, 1, 4) AS INTEGER) AS year, systolic_bp, diastolic_bp
    FROM bp_readings WHERE TRY_CAST(substr(measured_on, 1, 4) AS INTEGER) IS NOT NULL
),
clean_vitals AS (
    SELECT coalesce(b.patient_id, p.patient_id) AS patient_id, coalesce(b.year, p.year) AS year,
           b.bmi, p.systolic_bp, p.diastolic_bp, cp.birthyear, cp.sex
    FROM bmi_rows b FULL OUTER JOIN bp_rows p ON b.patient_id = p.patient_id AND b.year = p.year
    LEFT JOIN clean_patients cp ON cp.patient_id = coalesce(b.patient_id, p.patient_id)
),
dx_kept AS (
    SELECT patient_id, TRY_CAST(substr(recorded_on, 1, 4) AS INTEGER) AS year,
           CASE WHEN replace(icd9_code, ' ', '') = '907.O' THEN '907.0' ELSE replace(icd9_code, ' ', '') END AS icd9
    FROM diagnosis_events
    WHERE regexp_matches(icd9_code, '^[0-9]') AND TRY_CAST(substr(recorded_on, 1, 4) AS INTEGER) IS NOT NULL
),
dx_prefixed AS (
    SELECT patient_id, year, icd9, TRY_CAST(split_part(icd9, '.', 1) AS INTEGER) AS icd9_prefix FROM dx_kept
),
clean_diagnoses AS (
    SELECT patient_id, year, icd9, icd9_prefix,
           CASE WHEN icd9_prefix BETWEEN 1 AND 139 THEN 1 WHEN icd9_prefix BETWEEN 140 AND 239 THEN 2
                WHEN icd9_prefix BETWEEN 240 AND 279 THEN 3 WHEN icd9_prefix BETWEEN 280 AND 289 THEN 4
                WHEN icd9_prefix BETWEEN 290 AND 319 THEN 5 WHEN icd9_prefix BETWEEN 320 AND 389 THEN 6
                WHEN icd9_prefix BETWEEN 390 AND 459 THEN 7 WHEN icd9_prefix BETWEEN 460 AND 519 THEN 8
                WHEN icd9_prefix BETWEEN 520 AND 579 THEN 9 WHEN icd9_prefix BETWEEN 580 AND 629 THEN 10
                WHEN icd9_prefix BETWEEN 630 AND 679 THEN 11 WHEN icd9_prefix BETWEEN 680 AND 709 THEN 12
                WHEN icd9_prefix BETWEEN 710 AND 739 THEN 13 WHEN icd9_prefix BETWEEN 740 AND 759 THEN 14
                WHEN icd9_prefix BETWEEN 760 AND 779 THEN 15 WHEN icd9_prefix BETWEEN 780 AND 799 THEN 16
                WHEN icd9_prefix BETWEEN 800 AND 999 THEN 17 ELSE 0 END AS icd9_bucket
    FROM dx_prefixed
),
med_words AS (
    SELECT patient_id, dispensed_on, TRY_CAST(substr(dispensed_on, 1, 4) AS INTEGER) AS year,
           CASE WHEN drug_text IS NOT NULL AND NOT regexp_matches(drug_text, '[^\x00-\x7F]') THEN
               list_filter(
                   list_transform(
                       list_filter(regexp_split_to_array(drug_text, '\s+'), lambda w: NOT regexp_matches(w, '^[0-9]')),
                       lambda w: replace(lower(w), '.', '')),
                   lambda w: w <> '')[1]
           END AS med
    FROM medication_orders
),
medication_words AS (
    SELECT * FROM med_words WHERE year IS NOT NULL AND med IS NOT NULL
),
clean_medications AS (
    SELECT DISTINCT patient_id, year, med FROM medication_words
),
medication_classes AS (
    SELECT m.patient_id, m.year, m.med, n.drug_id, c.class_id
    FROM clean_medications m JOIN drug_names n ON n.drug_name = m.med
    JOIN drug_class_map c ON c.drug_id = n.drug_id
),
clean_labs AS (
    SELECT * FROM (
        SELECT patient_id, TRY_CAST(substr(sampled_on, 1, 4) AS INTEGER) AS year,
               TRY_CAST(substr(sampled_on, 1, 8) AS INTEGER) AS event_date,
               translate(lower(test_name), ''' ', '') AS test, result_value AS test_outcome
        FROM lab_results)
    WHERE year IS NOT NULL AND test IS NOT NULL AND test_outcome IS NOT NULL AND test_outcome <> 0
),
follow_up AS (
    SELECT patient_id, max(year) AS last_year FROM clean_diagnoses GROUP BY patient_id HAVING max(year) = 2013
),
hba1c_repeated AS (
    SELECT patient_id, min(year) AS onset_year, count(*) AS n_readings FROM clean_labs
    WHERE test = 'hba1c(%)' AND test_outcome >= 6.5 GROUP BY patient_id HAVING count(*) >= 2
),
vitals_ids AS (SELECT DISTINCT patient_id FROM clean_vitals),
diabetes_onset AS (
    SELECT patient_id, min(year) AS onset_year FROM (
        SELECT patient_id, onset_year AS year FROM hba1c_repeated
        UNION ALL SELECT patient_id, year FROM clean_diagnoses WHERE icd9_prefix = 250
        UNION ALL SELECT patient_id, year FROM medication_classes WHERE class_id = 2
    ) GROUP BY patient_id
),
diabetes_cohort AS (
    SELECT patient_id, onset_year FROM diabetes_onset
    WHERE onset_year <= 2008 AND patient_id IN (SELECT patient_id FROM vitals_ids)
      AND patient_id IN (SELECT patient_id FROM follow_up)
),
prediabetes_onset AS (
    SELECT patient_id, min(year) AS onset_year FROM (
        SELECT patient_id, year FROM clean_labs WHERE test = 'hba1c(%)' AND test_outcome >= 5.7 AND test_outcome < 6.5
        UNION ALL SELECT patient_id, year FROM clean_diagnoses WHERE contains(icd9, '790.2')
    ) GROUP BY patient_id
),
prediabetes_cohort AS (
    SELECT patient_id, onset_year FROM prediabetes_onset
    WHERE onset_year <= 2008 AND patient_id IN (SELECT patient_id FROM vitals_ids)
      AND patient_id IN (SELECT patient_id FROM follow_up)
      AND patient_id NOT IN (SELECT patient_id FROM diabetes_cohort)
),
creatinine AS (
    SELECT l.patient_id, l.year, l.test_outcome AS s, l.year - p.birthyear AS age, p.sex = 1 AS female
    FROM clean_labs l JOIN clean_patients p ON p.patient_id = l.patient_id
    WHERE l.test = 'creatinineserum' AND p.birthyear IS NOT NULL AND p.sex IS NOT NULL
),
egfr_ckd_epi AS (
    SELECT patient_id, year, s AS creatinine,
           141 * pow(least(s / CASE WHEN female THEN 0.7 ELSE 0.9 END, 1), CASE WHEN female THEN -0.329 ELSE -0.411 END)
               * pow(greatest(s / CASE WHEN female THEN 0.7 ELSE 0.9 END, 1), -1.209)
               * pow(0.993, age) * CASE WHEN female THEN 1.018 ELSE 1 END AS egfr
    FROM creatinine
),
egfr_mdrd AS (
    SELECT patient_id, year, s AS creatinine,
           CASE WHEN age > 0 THEN 186 * pow(s, -1.154) * pow(age, -0.203) * CASE WHEN female THEN 0.742 ELSE 1 END END AS egfr
    FROM creatinine
),
outcome_patterns(outcome, pattern) AS (
    VALUES ('renal', '250.4'), ('renal', '585'), ('eyes', '250.5'), ('eyes', '362.0'),
           ('nerves', '250.6'), ('nerves', '357.2'), ('pvd', '250.7'), ('pvd', '443.9'), ('pvd', '440'),
           ('cevd', '430'), ('cevd', '431'), ('cevd', '432'), ('cevd', '433'), ('cevd', '434'), ('cevd', '435'),
           ('cevd', '437'), ('cevd', '438'),
           ('cavd', '410'), ('cavd', '411'), ('cavd', '412'), ('cavd', '413'), ('cavd', '414')
),
outcome_onset AS (
    SELECT patient_id, outcome, min(year) AS onset_year FROM (
        SELECT DISTINCT d.patient_id, o.outcome, d.year FROM clean_diagnoses d
        JOIN outcome_patterns o ON contains(d.icd9, o.pattern)
        UNION ALL
        SELECT patient_id, 'renal', min(year) FROM clean_labs
        WHERE test = 'albumin/creatineratio-u' AND test_outcome >= 30 GROUP BY patient_id HAVING count(*) >= 2
        UNION ALL
        SELECT patient_id, 'renal', year FROM egfr_ckd_epi WHERE egfr < 60
    ) GROUP BY patient_id, outcome
),
outcomes(outcome) AS (VALUES ('eyes'), ('renal'), ('nerves'), ('pvd'), ('cevd'), ('cavd')),
members AS (
    SELECT 'diabetes' AS population, patient_id, onset_year FROM diabetes_cohort
    UNION ALL SELECT 'prediabetes', patient_id, onset_year FROM prediabetes_cohort
),
training_labels AS (
    SELECT m.population, o.outcome, m.patient_id,
           CASE WHEN oo.onset_year <= 2013 THEN 1 ELSE 0 END AS y
    FROM members m CROSS JOIN outcomes o
    LEFT JOIN outcome_onset oo ON oo.patient_id = m.patient_id AND oo.outcome = o.outcome
    WHERE oo.onset_year IS NULL OR oo.onset_year > 2008
),
complication_free AS (
    SELECT population, patient_id FROM training_labels GROUP BY population, patient_id
    HAVING count(DISTINCT outcome) = 6
),
yearly_vitals AS (
    SELECT patient_id, year, avg(bmi) AS bmi, avg(systolic_bp) AS systolic_bp, avg(diastolic_bp) AS diastolic_bp
    FROM clean_vitals GROUP BY patient_id, year
),
glucose_score AS (
    SELECT patient_id, avg(test_outcome) AS g FROM clean_labs WHERE test = 'glucose' AND year <= 2008 GROUP BY patient_id
),
standin_predictions AS (
    SELECT t.outcome, t.patient_id, t.y, CAST(t.patient_id % 5 AS INTEGER) AS fold, coalesce(g.g, 0.0) AS score
    FROM training_labels t LEFT JOIN glucose_score g ON g.patient_id = t.patient_id
    WHERE t.population = 'diabetes'
)
