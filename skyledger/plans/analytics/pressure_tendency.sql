WITH readings AS (FROM $readings WHERE pressure_hpa IS NOT NULL)
SELECT
    own.city_id,
    own.observed_at,
    own.pressure_hpa,
    if(own.micros - earlier.micros <= 4 * 3600e6, earlier.observed_at, NULL) AS earlier_at,
    if(earlier_at IS NULL, NULL, own.pressure_hpa::BIGINT - earlier.pressure_hpa) AS change_hpa
FROM readings own
ASOF LEFT JOIN readings earlier ON earlier.city_id = own.city_id AND earlier.micros <= own.micros - 3 * 3600000000
