WITH medians AS (
    SELECT city_id, local_date, median(temperature_celsius) AS own_median
    FROM $dated_rows SEMI JOIN cities USING (city_id)
    GROUP BY ALL
)
SELECT
    own.*,
    count(other.city_id) AS neighbours,
    median(other.own_median) AS neighbour_median,
    coalesce(neighbours >= 3 AND abs(own.own_median - neighbour_median) > 3, false) AS suspect
FROM medians own
LEFT JOIN $city_distances link ON link.city_id = own.city_id AND distance_km <= 50
LEFT JOIN medians other ON other.city_id = link.other_id AND other.local_date = own.local_date
GROUP BY own.city_id, own.local_date, own.own_median
