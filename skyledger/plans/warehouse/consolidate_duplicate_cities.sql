WITH RECURSIVE links AS (FROM $city_distances WHERE distance_km <= 3),
reachable (member, city_id) AS (
    SELECT city_id, city_id FROM cities
    UNION
    SELECT member, other_id FROM reachable JOIN links USING (city_id)
),
survivors AS (SELECT member, min(city_id) AS surviving_id FROM reachable GROUP BY member),
sources AS (
    SELECT * REPLACE (coalesce(surviving_id, city_id) AS city_id), greatest(measurement_count, 1) AS weight
    FROM weather_daily_aggregates LEFT JOIN survivors ON member = city_id
),
merged AS (
    SELECT
        city_id,
        aggregate_date,
        min(aggregate_id) AS aggregate_id,
        (round(sum((avg_temperature * 10)::BIGINT * weight) / sum(weight)) / 10)::DECIMAL(4, 1) AS avg_temperature,
        max(max_temperature) AS max_temperature,
        min(min_temperature) AS min_temperature,
        (round(sum((avg_feels_like * 10)::BIGINT * weight) / sum(weight)) / 10)::DECIMAL(4, 1) AS avg_feels_like,
        (round(sum((avg_pressure * 100)::BIGINT * weight) / sum(weight)) / 100)::DECIMAL(8, 2) AS avg_pressure,
        (round(sum((avg_humidity * 100)::BIGINT * weight) / sum(weight)) / 100)::DECIMAL(5, 2) AS avg_humidity,
        (round(sum((avg_wind_speed * 100)::BIGINT * weight) / sum(weight)) / 100)::DECIMAL(5, 2) AS avg_wind_speed,
        max(max_wind_gust) AS max_wind_gust,
        sum(total_rainfall)::DECIMAL(8, 2) AS total_rainfall,
        sum(measurement_count)::INT AS measurement_count,
        count(*) AS source_rows
    FROM sources
    GROUP BY city_id, aggregate_date
    HAVING coalesce(abs(sum(total_rainfall)), 0) < 1000000 AND TRY_CAST(sum(measurement_count) AS INT) IS NOT NULL
),
facts AS (
    SELECT coalesce(surviving_id, city_id) AS city_id, observed_on AS aggregate_date, count(*) AS stored
    FROM $stored_facts LEFT JOIN survivors ON member = city_id
    GROUP BY ALL
)
SELECT merged.*, coalesce(stored, 0) AS fact_rows FROM merged LEFT JOIN facts USING (city_id, aggregate_date)
