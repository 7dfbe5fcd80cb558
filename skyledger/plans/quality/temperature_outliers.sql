WITH centred AS (
    SELECT *, median(temperature_celsius) OVER (PARTITION BY city_id, local_date) AS day_median
    FROM $dated_rows
    QUALIFY count(temperature_celsius) OVER (PARTITION BY city_id, local_date) >= 5
)
SELECT
    row_id, city_id, local_date, temperature_celsius, day_median,
    median(abs(temperature_celsius - day_median)) OVER (PARTITION BY city_id, local_date) AS day_mad
FROM centred
QUALIFY abs(temperature_celsius - day_median) > 5 * greatest(day_mad, 1)
