WITH spans AS (
    SELECT *, greatest(lag(micros) OVER (PARTITION BY city_id ORDER BY micros), micros - 3600000000) AS since
    FROM $readings
),
parts AS (
    SELECT
        *,
        epoch_us(timezone('Asia/Ho_Chi_Minh', day::TIMESTAMP)) AS midnight,
        (least(micros, midnight + 86400000000) - greatest(since, midnight)) / 1e6 AS seconds
    FROM (SELECT *, unnest([observed_on - 1, observed_on]) AS day FROM spans)
)
SELECT city_id, day AS local_date, sum(seconds) AS covered_seconds, sum(rain_1h_mm * seconds / 3600) AS rainfall_mm
FROM parts
WHERE seconds > 0
GROUP BY ALL
