WITH days AS (
    SELECT city_id, aggregate_date, 'heat' AS record_kind, max_temperature::DECIMAL(5, 2) AS measure
    FROM weather_daily_aggregates
    UNION ALL
    SELECT city_id, aggregate_date, 'gust', max_wind_gust FROM weather_daily_aggregates WHERE max_wind_gust IS NOT NULL
)
SELECT
    city_id,
    record_kind,
    own.aggregate_date,
    own.measure AS record_value,
    max(earlier.measure) AS previous_value,
    first(earlier.aggregate_date ORDER BY earlier.measure DESC, earlier.aggregate_date) AS previous_date
FROM days own JOIN days earlier USING (city_id, record_kind)
WHERE earlier.aggregate_date < own.aggregate_date
GROUP BY ALL
HAVING count(*) >= 30 AND record_value > previous_value
