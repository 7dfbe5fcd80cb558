SELECT * EXCLUDE (message_id) FROM $clean_observations ANTI JOIN lake_observations USING (city_id, observed_at)
