WITH entrants AS (
    SELECT 'diabetes' AS population, patient_id FROM diabetes_onset
    WHERE onset_year <= 2008 AND patient_id IN (SELECT patient_id FROM vitals_ids)
    UNION ALL
    SELECT 'prediabetes', patient_id FROM prediabetes_onset
    WHERE onset_year <= 2008 AND patient_id IN (SELECT patient_id FROM vitals_ids)
      AND patient_id NOT IN (SELECT patient_id FROM diabetes_onset WHERE onset_year <= 2008)
),
last_seen AS (
    SELECT patient_id, least(max(year), 2013) AS last_year
    FROM (SELECT patient_id, year FROM clean_diagnoses UNION ALL SELECT patient_id, year FROM clean_labs) GROUP BY patient_id
),
followed AS (
    SELECT e.population, o.outcome, p.sex,
           coalesce(oo.onset_year BETWEEN 2009 AND 2013, false) AS event,
           CASE WHEN oo.onset_year BETWEEN 2009 AND 2013 THEN oo.onset_year ELSE l.last_year END - 2008 AS t
    FROM entrants e CROSS JOIN outcomes o
    LEFT JOIN outcome_onset oo ON oo.patient_id = e.patient_id AND oo.outcome = o.outcome
    LEFT JOIN last_seen l ON l.patient_id = e.patient_id
    LEFT JOIN clean_patients p ON p.patient_id = e.patient_id
    WHERE oo.onset_year IS NULL OR oo.onset_year > 2008
),
sex_groups(sex_group, wanted) AS (VALUES ('all', NULL), ('female', 1), ('male', 0)),
counted AS (
    SELECT f.population, f.outcome, g.sex_group, y.year, count(*) AS at_risk,
           count(*) FILTER (WHERE f.t = y.year AND f.event) AS events,
           count(*) FILTER (WHERE f.t = y.year AND NOT f.event) AS censored
    FROM followed f JOIN sex_groups g ON g.wanted IS NULL OR g.wanted = f.sex
    JOIN (SELECT CAST(unnest(range(1, 6)) AS INTEGER) AS year) y ON f.t >= y.year
    GROUP BY ALL
),
estimated AS (
    SELECT a.population, a.outcome, a.sex_group, a.year, a.at_risk, a.events, a.censored,
           product(1 - b.events / b.at_risk) AS survival,
           sum(b.events / nullif(b.at_risk * (b.at_risk - b.events), 0)) AS spread
    FROM counted a JOIN counted b ON a.population = b.population AND a.outcome = b.outcome AND a.sex_group = b.sex_group AND b.year <= a.year
    GROUP BY ALL
)
SELECT population, outcome, sex_group, year, at_risk, events, censored, survival,
       CASE WHEN survival > 0 THEN survival * sqrt(spread) END AS std_error
FROM estimated
