WITH states AS (
    SELECT *, coalesce(last_value(
        CASE WHEN wind_speed >= 8 THEN true WHEN wind_speed < 5.5 THEN false END IGNORE NULLS
    ) OVER (PARTITION BY city_id ORDER BY dt), false) AS alerting
    FROM $first_messages
    WHERE wind_speed BETWEEN 0 AND 120
),
changes AS (
    SELECT *, alerting AND NOT lag(alerting, 1, false) OVER (PARTITION BY city_id ORDER BY dt) AS opens FROM states
),
numbered AS (SELECT *, count_if(opens) OVER (PARTITION BY city_id ORDER BY dt) AS alert FROM changes)
SELECT
    city_id,
    min(observed_at) AS opened_at,
    min(observed_at) FILTER (NOT alerting) AS cleared_at,
    max(wind_speed) FILTER (alerting) AS peak_speed,
    count(*) FILTER (alerting) AS observations
FROM numbered
WHERE alert > 0
GROUP BY city_id, alert
