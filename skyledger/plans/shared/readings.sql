-- The first lake row of each city and time, with its number of copies.
SELECT *, count(*) OVER (PARTITION BY city_id, observed_at) AS copies, epoch_us(observed_at) AS micros
FROM $lake
WHERE city_id IS NOT NULL AND observed_at IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY city_id, observed_at)
