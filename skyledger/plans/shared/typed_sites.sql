-- The distinct sites with their coordinates as numbers.
SELECT
    site_name, lat, lon,
    CASE WHEN regexp_full_match(lat, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN lat::DOUBLE END AS latitude,
    CASE WHEN regexp_full_match(lon, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN lon::DOUBLE END AS longitude,
    count(*) AS copies
FROM sites
GROUP BY site_name, lat, lon
