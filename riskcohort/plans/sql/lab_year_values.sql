SELECT patient_id, year, test, avg(test_outcome) AS value FROM clean_labs GROUP BY patient_id, year, test
