-- The dimension after the cities of `incoming` have entered.
SELECT * FROM cities UNION ALL BY NAME SELECT city_id, city_name, latitude, longitude FROM $new_cities
