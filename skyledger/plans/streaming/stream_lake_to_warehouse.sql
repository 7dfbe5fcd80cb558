WITH incoming AS $lake,
appended AS (
    SELECT fact.*
    FROM $fitting_facts fact ANTI JOIN weather_measurements USING (city_id, observed_at)
    WHERE city_id IN (SELECT city_id FROM cities)
        OR row_id >= (SELECT row_id FROM $new_cities city WHERE city.city_id = fact.city_id)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY city_id, observed_at)
)
SELECT
    city_id,
    observed_on AS local_date,
    city_name,
    count(*) AS fact_rows,
    count(row_id) AS appended_rows,
    sum(temperature_celsius)::DECIMAL(18, 1) AS temperature_sum
FROM (FROM $stored_facts UNION ALL BY NAME FROM appended) LEFT JOIN $known_cities USING (city_id)
GROUP BY ALL
