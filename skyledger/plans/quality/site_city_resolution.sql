SELECT
    site_name,
    body.id AS city_id,
    count(DISTINCT response_id) AS responses,
    min(fetched_at) AS first_fetched_at,
    max(fetched_at) AS last_fetched_at,
    count(*) OVER (PARTITION BY body.id) AS sites_of_city,
    row_number() OVER (PARTITION BY body.id ORDER BY count(DISTINCT response_id) DESC, site_name) > 1 AS redundant
FROM api_responses
WHERE http_status < 400 AND site_name IS NOT NULL AND body.id IS NOT NULL
GROUP BY site_name, body.id
