SELECT t.population, t.outcome, c.cohort_size, count(*) AS at_risk, sum(t.y) AS cases,
       round(100.0 * sum(t.y) / count(*), 1) AS pct
FROM training_labels t JOIN (SELECT population, count(*) AS cohort_size FROM members GROUP BY population) c
  ON c.population = t.population
GROUP BY t.population, t.outcome, c.cohort_size
