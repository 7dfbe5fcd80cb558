WITH marked AS (
    SELECT *, (lag(rain_1h_mm) OVER city > 0 AND micros - lag(micros) OVER city <= 7200e6) IS NOT TRUE AS starts
    FROM $readings
    WINDOW city AS (PARTITION BY city_id ORDER BY micros)
),
numbered AS (
    SELECT *, count_if(starts) OVER (PARTITION BY city_id ORDER BY micros) AS episode FROM marked WHERE rain_1h_mm > 0
)
SELECT
    city_id,
    min(observed_at) AS episode_start,
    max(observed_at) AS episode_end,
    count(*) AS readings,
    max(rain_1h_mm) AS peak_rain_1h,
    first(observed_at ORDER BY rain_1h_mm DESC, observed_at) AS peak_at
FROM numbered
GROUP BY city_id, episode
