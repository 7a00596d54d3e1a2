SELECT patient_id, year, creatinine, egfr FROM egfr_ckd_epi
