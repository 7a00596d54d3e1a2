SELECT m.population, m.patient_id,
       CASE WHEN EXISTS (SELECT 1 FROM clean_diagnoses d WHERE d.patient_id = m.patient_id
                         AND d.icd9 IN ('305.1', 'V15.82') AND d.year <= 2008) THEN 1 ELSE 0 END AS smoking
FROM members m
