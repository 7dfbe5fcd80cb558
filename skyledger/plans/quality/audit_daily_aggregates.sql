WITH actual AS (
    SELECT
        city_id,
        observed_on AS aggregate_date,
        count(*) AS fact_count,
        (round(avg((temperature_celsius * 10)::INT)) / 10)::DECIMAL(4, 1) AS fact_avg_temperature
    FROM $stored_facts
    GROUP BY ALL
)
SELECT
    actual.*,
    measurement_count AS stored_count,
    avg_temperature AS stored_avg_temperature,
    CASE
        WHEN aggregate_id IS NULL THEN 'missing'
        WHEN measurement_count <> fact_count THEN 'count_differs'
        WHEN avg_temperature <> fact_avg_temperature THEN 'temperature_differs'
        ELSE 'ok'
    END AS status
FROM actual LEFT JOIN weather_daily_aggregates USING (city_id, aggregate_date)
