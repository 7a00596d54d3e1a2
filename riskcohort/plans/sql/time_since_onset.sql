SELECT population, patient_id, 2008 - onset_year AS years FROM members
