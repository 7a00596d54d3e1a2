WITH v AS (
    SELECT patient_id, year, 'bmi' AS measure, bmi AS value FROM clean_vitals WHERE bmi IS NOT NULL
    UNION ALL SELECT patient_id, year, 'systolic_bp', systolic_bp FROM clean_vitals WHERE systolic_bp IS NOT NULL
    UNION ALL SELECT patient_id, year, 'diastolic_bp', diastolic_bp FROM clean_vitals WHERE diastolic_bp IS NOT NULL)
SELECT patient_id, measure, min(value) AS "min", max(value) AS "max", avg(value) AS mean, stddev_samp(value) AS std,
       count(*) AS n, last(value ORDER BY year, value) - first(value ORDER BY year, value) AS trend,
       max(value) - min(value) AS trend1,
       avg(value) FILTER (WHERE year = 2008) - avg(value) FILTER (WHERE year = 2006) AS trend2
FROM v WHERE year <= 2008 GROUP BY patient_id, measure
