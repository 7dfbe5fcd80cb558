WITH RECURSIVE cells AS (
    SELECT city_id, floor(epoch(observed_at) / 3600) AS hour, min(row_id) AS cell, max(rain_1h_mm) AS peak
    FROM $lake SEMI JOIN cities USING (city_id)
    WHERE rain_1h_mm > 0 AND observed_at IS NOT NULL
    GROUP BY ALL
),
near AS (
    SELECT city_id, other_id FROM $city_distances WHERE distance_km <= 50 UNION ALL SELECT city_id, city_id FROM cities
),
links AS MATERIALIZED (
    SELECT a.cell, b.cell AS other
    FROM (SELECT *, hour + unnest([-1, 0, 1]) AS other_hour FROM cells JOIN near USING (city_id)) a
    JOIN cells b ON b.city_id = a.other_id AND b.hour = a.other_hour
),
labels (cell, system) USING KEY (cell) AS (
    SELECT cell, cell FROM cells
    UNION ALL
    SELECT links.other, min(changed.system)
    FROM labels changed JOIN links USING (cell) JOIN recurring.labels known ON known.cell = links.other
    WHERE changed.system < known.system
    GROUP BY links.other
)
SELECT
    to_timestamp(min(hour) * 3600) AS first_hour,
    first(city_id ORDER BY hour, city_id) AS origin_city_id,
    to_timestamp(max(hour) * 3600) AS last_hour,
    count(*) AS cell_count,
    count(DISTINCT city_id) AS city_count,
    max(peak) AS peak_rain_1h
FROM cells JOIN labels USING (cell)
GROUP BY system
