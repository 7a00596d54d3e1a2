WITH started AS (
    SELECT m.patient_id, n.drug_id, min(TRY_STRPTIME(substr(m.dispensed_on, 1, 8), '%Y%m%d'))::DATE AS day
    FROM medication_words m
    JOIN drug_names n ON n.drug_name = m.med JOIN drug_class_map c ON c.drug_id = n.drug_id
    WHERE c.class_id = 2 AND m.patient_id IN (SELECT patient_id FROM diabetes_cohort)
      AND regexp_matches(substr(m.dispensed_on, 1, 8), '^[0-9]{8}$')
      AND TRY_STRPTIME(substr(m.dispensed_on, 1, 8), '%Y%m%d') IS NOT NULL
    GROUP BY ALL
),
steps AS (
    SELECT patient_id, day, string_agg(CAST(drug_id AS VARCHAR), '+' ORDER BY drug_id) AS name,
           row_number() OVER (PARTITION BY patient_id ORDER BY day) AS place,
           day - lag(day) OVER (PARTITION BY patient_id ORDER BY day) AS days
    FROM started GROUP BY patient_id, day
),
reached AS (
    SELECT a.patient_id, a.place, a.days, string_agg(b.name, '>' ORDER BY b.place) AS path
    FROM steps a JOIN steps b ON b.patient_id = a.patient_id AND b.place <= a.place GROUP BY ALL
    UNION ALL SELECT patient_id, 0, NULL, '' FROM diabetes_cohort
),
ends AS (SELECT patient_id, max(place) AS last_place FROM reached GROUP BY patient_id)
SELECT path, count(*) AS n_reached, count(*) FILTER (WHERE place = last_place) AS n_ended, median(days) AS median_days
FROM reached JOIN ends USING (patient_id) GROUP BY path
