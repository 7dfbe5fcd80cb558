WITH days AS (
    SELECT city_id, local_date, struct_pack(city_name, latitude, longitude) AS identity
    FROM $dated_rows
    WHERE city_name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY city_id, local_date, identity
    QUALIFY row_number() OVER (PARTITION BY city_id, local_date ORDER BY count(*) DESC, identity) = 1
),
changes AS (FROM days QUALIFY identity IS DISTINCT FROM lag(identity) OVER (PARTITION BY city_id ORDER BY local_date))
SELECT
    city_id,
    (row_number() OVER versions)::INT AS version_number,
    unnest(identity),
    local_date AS valid_from,
    lead(local_date) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY city_id ORDER BY local_date)
