WITH incoming AS (FROM $lake WHERE local_date IS NOT NULL),
known AS $known_cities,
classified AS (
    SELECT *, row_id IN (SELECT row_id FROM $new_cities) AS brings_city, CASE
        WHEN row_id NOT IN (SELECT row_id FROM $fitting_facts SEMI JOIN known USING (city_id)) THEN 'rejected'
        WHEN row_id NOT IN (SELECT row_id FROM $accepted_facts) THEN 'repeated'
        WHEN EXISTS (FROM weather_measurements m WHERE m.city_id = i.city_id AND m.observed_at = i.observed_at)
            THEN 'present'
        ELSE 'appended'
    END AS class
    FROM incoming i
)
SELECT
    local_date,
    count(*) AS lake_rows,
    count(*) FILTER (class = 'rejected') AS rejected_rows,
    count(*) FILTER (class = 'repeated') AS repeated_rows,
    count(*) FILTER (class = 'present') AS present_rows,
    count(*) FILTER (class = 'appended') AS appended_rows,
    count(*) FILTER (brings_city) AS new_cities,
    count(DISTINCT city_id) FILTER (class IN ('present', 'appended')) AS city_days
FROM classified
GROUP BY local_date
