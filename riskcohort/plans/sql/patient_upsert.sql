SELECT patient_id,
       arg_max(sex_code, (updated_at, sex_code)) FILTER (WHERE sex_code IS NOT NULL) AS sex_code,
       arg_max(birth_date, (updated_at, birth_date)) FILTER (WHERE birth_date IS NOT NULL) AS birth_date,
       max(updated_at) AS updated_at
FROM demographics GROUP BY patient_id
