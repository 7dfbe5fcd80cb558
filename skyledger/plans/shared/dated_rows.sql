-- The lake rows with a city and a date, repeats included.
SELECT * FROM $lake WHERE city_id IS NOT NULL AND local_date IS NOT NULL
