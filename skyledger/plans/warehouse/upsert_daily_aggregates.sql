WITH incoming AS $lake,
known AS (FROM cities),
facts AS (SELECT *, observed_on AS aggregate_date FROM $accepted_facts),
fresh AS $fitting_aggregates
SELECT fresh.*, if(aggregate_id IS NULL, 'added', 'replaced') AS merge_action, aggregate_id AS kept_id
FROM fresh LEFT JOIN weather_daily_aggregates USING (city_id, aggregate_date)
UNION ALL BY NAME
SELECT * EXCLUDE (aggregate_id, updated_at), 'kept' AS merge_action, aggregate_id AS kept_id
FROM weather_daily_aggregates ANTI JOIN fresh USING (city_id, aggregate_date)
