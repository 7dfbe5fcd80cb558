WITH steps AS (
    SELECT
        city_id,
        lag(observed_at) OVER (PARTITION BY city_id ORDER BY observed_at) AS gap_start,
        observed_at AS gap_end,
        (micros - epoch_us(gap_start)) // 1000000 AS gap_seconds
    FROM $readings
)
SELECT *, quantile_disc(gap_seconds, 0.5) OVER (PARTITION BY city_id) AS usual_step_seconds
FROM steps
QUALIFY gap_seconds > greatest(3 * usual_step_seconds, 600)
