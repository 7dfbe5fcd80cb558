WITH classified AS (
    SELECT
        city_id,
        if(
            wind_speed_mps < 0.5,
            'calm',
            ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][round(wind_direction_deg / 45)::INT + 1]
        ) AS sector,
        CASE
            WHEN wind_speed_mps >= 13.9 THEN 'gale'
            WHEN wind_speed_mps >= 8 THEN 'strong'
            WHEN wind_speed_mps >= 3.4 THEN 'moderate'
            WHEN wind_speed_mps >= 0.5 THEN 'light'
            ELSE 'calm'
        END AS speed_class
    FROM $lake
    WHERE city_id IS NOT NULL AND wind_speed_mps >= 0 AND wind_direction_deg BETWEEN 0 AND 360
)
SELECT *, count(*) AS lake_rows, count(*) / sum(count(*)) OVER (PARTITION BY city_id) AS share
FROM classified
GROUP BY city_id, sector, speed_class
