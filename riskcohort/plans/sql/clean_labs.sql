SELECT patient_id, year, event_date, test, test_outcome FROM clean_labs
