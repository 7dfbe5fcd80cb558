SELECT
    a.city_id AS city_a,
    b.city_id AS city_b,
    distance_km,
    count(*) AS shared_days,
    CASE WHEN count(DISTINCT a.avg_temperature) > 1 AND count(DISTINCT b.avg_temperature) > 1
        THEN corr(a.avg_temperature, b.avg_temperature) END AS correlation,
    avg(a.avg_temperature::DOUBLE - b.avg_temperature) AS mean_difference
FROM $city_distances link
JOIN weather_daily_aggregates a ON a.city_id = link.city_id
JOIN weather_daily_aggregates b ON b.city_id = link.other_id AND b.aggregate_date = a.aggregate_date
WHERE link.city_id < link.other_id AND distance_km <= 100
GROUP BY ALL
HAVING count(*) >= 30
