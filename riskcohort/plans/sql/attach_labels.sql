SELECT d.icd9, coalesce(nullif(l.label, ''), d.icd9) AS label, d.n_rows, d.n_patients
FROM (SELECT icd9, count(*) AS n_rows, count(DISTINCT patient_id) AS n_patients FROM clean_diagnoses GROUP BY icd9) d
LEFT JOIN code_labels l ON l.icd9_code = d.icd9
