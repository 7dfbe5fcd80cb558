SELECT * EXCLUDE (message_id) FROM $clean_observations
