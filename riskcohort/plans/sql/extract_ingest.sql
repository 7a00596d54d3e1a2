SELECT source, rows_read, rows_kept, rows_read - rows_kept AS rows_rejected FROM (
    SELECT 'demographics' AS source, (SELECT count(*) FROM demographics) AS rows_read,
           (SELECT count(*) FROM clean_patients) AS rows_kept
    UNION ALL SELECT 'bmi_readings', (SELECT count(*) FROM bmi_readings), (SELECT count(*) FROM bmi_rows)
    UNION ALL SELECT 'bp_readings', (SELECT count(*) FROM bp_readings), (SELECT count(*) FROM bp_rows)
    UNION ALL SELECT 'diagnosis_events', (SELECT count(*) FROM diagnosis_events), (SELECT count(*) FROM clean_diagnoses)
    UNION ALL SELECT 'medication_orders', (SELECT count(*) FROM medication_orders), (SELECT count(*) FROM medication_words)
    UNION ALL SELECT 'lab_results', (SELECT count(*) FROM lab_results), (SELECT count(*) FROM clean_labs)
)
