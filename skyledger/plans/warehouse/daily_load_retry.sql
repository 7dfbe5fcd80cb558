WITH incoming AS (FROM $lake WHERE local_date = DATE '2024-05-23'),
known AS $known_cities,
facts AS (SELECT *, local_date AS aggregate_date FROM $accepted_facts),
fresh AS $fitting_aggregates,
final_facts AS (
    FROM weather_measurements UNION ALL BY NAME FROM facts ANTI JOIN weather_measurements USING (city_id, observed_at)
),
final_aggregates AS (
    FROM fresh UNION ALL BY NAME FROM weather_daily_aggregates ANTI JOIN fresh USING (city_id, aggregate_date)
)
SELECT
    city_id,
    (SELECT count(*) FROM final_facts WHERE city_id = known.city_id) AS fact_rows,
    (SELECT count(DISTINCT observed_at) FROM final_facts WHERE city_id = known.city_id) AS fact_times,
    (SELECT count(*) FROM final_aggregates WHERE city_id = known.city_id) AS aggregate_rows,
    (
        SELECT measurement_count FROM final_aggregates
        WHERE city_id = known.city_id AND aggregate_date = DATE '2024-05-23'
    ) AS day_count
FROM known
