SELECT
    ['country_day', 'country', 'day', 'total'][grouping(country, local_date) + 1] AS rollup_level,
    country,
    local_date,
    count(*) AS lake_rows,
    count(DISTINCT city_id) AS city_count,
    avg(temperature_celsius) AS avg_temperature,
    max(wind_gust_mps) AS max_wind_gust,
    count(*) FILTER (rain_1h_mm > 0) / count(*) AS rain_share
FROM (SELECT *, coalesce(nullif(upper(trim(country_code, ' ')), ''), '??') AS country FROM $dated_rows)
GROUP BY CUBE (country, local_date)
HAVING count(*) > 0
