SELECT
    measurement_id, city_id, observed_at,
    first_value(measurement_id) OVER copies AS kept_id,
    content IS DISTINCT FROM first_value(content) OVER copies AS values_differ
FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (measurement_id, created_at))) AS content FROM weather_measurements)
WINDOW copies AS (PARTITION BY city_id, observed_at ORDER BY measurement_id)
QUALIFY measurement_id <> kept_id
