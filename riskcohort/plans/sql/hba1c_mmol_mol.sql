SELECT patient_id, year, test_outcome AS hba1c_pct,
       CASE WHEN test_outcome >= 3.0 AND test_outcome < 18.0
            THEN CAST(round_even(10.93 * round_even(test_outcome, 1) - 23.5, 0) AS INTEGER) END AS hba1c_mmol
FROM clean_labs WHERE test = 'hba1c(%)'
