WITH thresholds AS (
    SELECT city_id, list(max_temperature ORDER BY max_temperature)[ceil(0.9 * count(*))::INT] AS threshold
    FROM weather_daily_aggregates
    GROUP BY city_id
),
hot AS (
    SELECT *, aggregate_date - (row_number() OVER (PARTITION BY city_id ORDER BY aggregate_date))::INT AS wave
    FROM weather_daily_aggregates JOIN thresholds USING (city_id)
    WHERE max_temperature >= threshold
)
SELECT
    city_id,
    min(aggregate_date) AS start_date,
    max(aggregate_date) AS end_date,
    count(*)::INT AS day_count,
    threshold,
    max(max_temperature) AS peak_temperature
FROM hot
GROUP BY city_id, wave, threshold
HAVING count(*) >= 3
