SELECT patient_id, year, event_date, test, test_outcome, loaded_at FROM (
    SELECT patient_id, TRY_CAST(substr(sampled_on, 1, 4) AS INTEGER) AS year,
           TRY_CAST(substr(sampled_on, 1, 8) AS INTEGER) AS event_date,
           translate(lower(test_name), ''' ', '') AS test, result_value AS test_outcome, loaded_at
    FROM (SELECT DISTINCT * FROM lab_results))
WHERE year IS NOT NULL AND test IS NOT NULL AND test_outcome IS NOT NULL AND test_outcome <> 0
