WITH means AS (
    SELECT
        city_id,
        local_date,
        count(*) AS windy_rows,
        avg(wind_speed_mps) AS speed,
        avg(wind_speed_mps * sin(radians(wind_direction_deg))) AS east,
        avg(wind_speed_mps * cos(radians(wind_direction_deg))) AS north,
        sqrt(east * east + north * north) AS net
    FROM $dated_rows
    WHERE wind_speed_mps > 0 AND wind_direction_deg BETWEEN 0 AND 360
    GROUP BY city_id, local_date
)
SELECT
    city_id, local_date, windy_rows,
    if(net < 1e-6, 0, net) AS vector_speed,
    vector_speed / speed AS steadiness,
    if(net < 1e-6, NULL, (round(degrees(atan2(east, north)), 6) + 360) % 360) AS direction_deg
FROM means
