SELECT
    city_id,
    observed_on AS local_date,
    count(*) AS kept_rows,
    sum(copies - 1)::BIGINT AS removed_rows,
    min(row_id) AS least_row_id,
    max(row_id) AS greatest_row_id,
    avg(temperature_celsius) AS avg_temperature
FROM $readings
GROUP BY ALL
