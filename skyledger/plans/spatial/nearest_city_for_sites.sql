WITH distances AS (
    SELECT
        site_name, lat, lon, city_id, city_name,
        2 * 6371 * asin(least(1, sqrt(
            sin(radians(s.latitude - c.latitude) / 2) ** 2
            + cos(radians(s.latitude)) * cos(radians(c.latitude)) * sin(radians(s.longitude - c.longitude) / 2) ** 2
        ))) AS distance_km
    FROM $typed_sites s
    JOIN cities c ON site_name IS NOT NULL AND abs(s.latitude) <= 90 AND abs(s.longitude) <= 180
    QUALIFY distance_km <= min(distance_km) OVER (PARTITION BY site_name, lat, lon) + 1e-6
)
SELECT * FROM distances QUALIFY city_id = min(city_id) OVER (PARTITION BY site_name, lat, lon)
