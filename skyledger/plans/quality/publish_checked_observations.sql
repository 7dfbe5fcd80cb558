WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY observed_at) - row_number() OVER (
        PARTITION BY city_id, temperature_celsius, pressure_hpa, humidity_percent, wind_speed_mps ORDER BY observed_at
    ) AS run
    FROM $readings
),
in_runs AS (
    SELECT *, if(count(*) OVER same >= 4 AND max(micros) OVER same - min(micros) OVER same >= 3 * 3600e6, 'stuck', 'ok')
        AS state
    FROM numbered
    WINDOW same AS (PARTITION BY city_id, run, temperature_celsius, pressure_hpa, humidity_percent, wind_speed_mps)
),
flagged AS (
    SELECT
        *,
        if(temperature_celsius BETWEEN -90 AND 60, state, 'impossible') AS first_flag,
        if(humidity_percent BETWEEN 1 AND 100, state, 'impossible') AS humidity_flag,
        if(wind_speed_mps BETWEEN 0 AND 120, state, 'impossible') AS wind_speed_flag
    FROM in_runs
),
outliers AS (
    SELECT row_id, 'outlier' AS second_flag
    FROM (
        SELECT *, abs(temperature_celsius - median(temperature_celsius) OVER (PARTITION BY city_id, observed_on))
            AS deviation
        FROM flagged
        WHERE first_flag = 'ok'
    )
    WINDOW city_day AS (PARTITION BY city_id, observed_on)
    QUALIFY count(*) OVER city_day >= 5 AND deviation > 5 * greatest(median(deviation) OVER city_day, 1)
)
SELECT
    city_id,
    observed_at,
    row_id,
    if(coalesce(second_flag, first_flag) = 'ok', temperature_celsius, NULL) AS temperature_celsius,
    coalesce(second_flag, first_flag) AS temperature_flag,
    if(humidity_flag = 'ok', humidity_percent, NULL) AS humidity_percent,
    humidity_flag,
    if(wind_speed_flag = 'ok', wind_speed_mps, NULL) AS wind_speed_mps,
    wind_speed_flag
FROM flagged LEFT JOIN outliers USING (row_id)
