SELECT t.population, t.patient_id,
       max(y) FILTER (WHERE outcome = 'eyes') AS eyes, max(y) FILTER (WHERE outcome = 'renal') AS renal,
       max(y) FILTER (WHERE outcome = 'nerves') AS nerves, max(y) FILTER (WHERE outcome = 'pvd') AS pvd,
       max(y) FILTER (WHERE outcome = 'cevd') AS cevd, max(y) FILTER (WHERE outcome = 'cavd') AS cavd,
       max(y) AS "any"
FROM training_labels t JOIN complication_free c ON c.population = t.population AND c.patient_id = t.patient_id
GROUP BY t.population, t.patient_id
