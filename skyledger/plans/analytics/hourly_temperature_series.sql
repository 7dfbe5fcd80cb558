WITH readings AS $readings,
hours AS (
    SELECT
        city_id,
        unnest(generate_series(ceil(min(micros) / 3600e6)::BIGINT, floor(max(micros) / 3600e6)::BIGINT))
            * 3600000000 AS micros
    FROM readings
    GROUP BY city_id
)
SELECT
    h.city_id,
    to_timestamp(h.micros / 1e6) AS hour_start,
    CASE
        WHEN a.micros = b.micros THEN 'observed'
        WHEN b.micros - a.micros <= 6 * 3600e6 THEN 'interpolated'
        ELSE 'gap'
    END AS origin,
    CASE origin
        WHEN 'observed' THEN a.temperature_celsius
        WHEN 'interpolated' THEN a.temperature_celsius
            + (b.temperature_celsius - a.temperature_celsius) * (h.micros - a.micros) / (b.micros - a.micros)
    END AS temperature_celsius
FROM hours h
ASOF JOIN readings a ON a.city_id = h.city_id AND a.micros <= h.micros
ASOF JOIN readings b ON b.city_id = h.city_id AND b.micros >= h.micros
