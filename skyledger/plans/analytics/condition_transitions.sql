WITH steps AS (
    SELECT
        city_id,
        lower(trim(lag(weather_condition) OVER city, ' ')) AS from_condition,
        lower(trim(weather_condition, ' ')) AS to_condition
    FROM $readings
    WINDOW city AS (PARTITION BY city_id ORDER BY micros)
    QUALIFY micros - lag(micros) OVER city <= 3 * 3600e6
)
SELECT
    *,
    count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY city_id, from_condition) AS probability
FROM steps
GROUP BY city_id, from_condition, to_condition
