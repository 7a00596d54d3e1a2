SELECT patient_id, test, min(test_outcome) AS "min", max(test_outcome) AS "max",
       avg(test_outcome) AS mean, stddev_samp(test_outcome) AS std, count(*) AS n,
       last(test_outcome ORDER BY event_date ASC NULLS FIRST, test_outcome)
         - first(test_outcome ORDER BY event_date ASC NULLS FIRST, test_outcome) AS trend,
       max(test_outcome) - min(test_outcome) AS trend1,
       avg(test_outcome) FILTER (WHERE year = 2008) - avg(test_outcome) FILTER (WHERE year = 2006) AS trend2
FROM clean_labs WHERE year <= 2008 GROUP BY patient_id, test
