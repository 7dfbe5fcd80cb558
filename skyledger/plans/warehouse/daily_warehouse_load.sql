WITH incoming AS (FROM $lake WHERE local_date = DATE '2024-05-23'),
known AS $known_cities,
facts AS (SELECT *, local_date AS aggregate_date FROM $accepted_facts),
fresh AS $fitting_aggregates,
final_facts AS (
    SELECT city_id, observed_on FROM $stored_facts
    UNION ALL
    SELECT city_id, observed_on FROM facts ANTI JOIN weather_measurements USING (city_id, observed_at)
),
final_aggregates AS (
    FROM fresh
    UNION ALL BY NAME
    SELECT * EXCLUDE (aggregate_id, updated_at)
    FROM weather_daily_aggregates ANTI JOIN fresh USING (city_id, aggregate_date)
)
SELECT
    a.*,
    city_name,
    (SELECT count(*) FROM final_facts f WHERE f.city_id = a.city_id AND observed_on = aggregate_date) AS stored_facts
FROM final_aggregates a LEFT JOIN known USING (city_id)
WHERE aggregate_date = DATE '2024-05-23'
