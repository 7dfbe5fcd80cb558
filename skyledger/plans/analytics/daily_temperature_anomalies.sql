SELECT
    city_id,
    aggregate_date,
    (count(*) OVER baseline)::INT AS baseline_days,
    if(baseline_days >= 15, avg_temperature - avg(avg_temperature) OVER baseline, NULL) AS anomaly,
    if(count(DISTINCT avg_temperature) OVER baseline > 1, anomaly / stddev_samp(avg_temperature) OVER baseline, NULL)
        AS z_score
FROM weather_daily_aggregates
WINDOW baseline AS (
    PARTITION BY city_id ORDER BY aggregate_date RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
