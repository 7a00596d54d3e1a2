SELECT 'diabetes' AS population, 'glucose' AS model, 23 AS seed, outcome, patient_id, fold, y, score
FROM standin_predictions
