SELECT * FROM $clean_observations
