SELECT * EXCLUDE (correction_id), correction_id AS last_correction_id FROM corrected
