WITH responses AS (
    SELECT DISTINCT * EXCLUDE (body), coalesce(http_status < 400 AND body IS NOT NULL, false) AS ok FROM api_responses
)
SELECT
    site_name,
    coalesce(site_name IN (SELECT site_name FROM sites), false) AS listed,
    count(*) FILTER (attempt = 1) AS polls,
    count(*) FILTER (attempt = 1 AND NOT ok) AS failed_polls,
    count(*) FILTER (attempt > 1) AS retries,
    count(*) FILTER (attempt > 1 AND ok) AS successful_retries,
    count(*) FILTER (http_status = 429) AS rate_limited,
    max(fetched_at) FILTER (ok) AS last_success_at
FROM (SELECT site_name FROM sites UNION SELECT site_name FROM responses) LEFT JOIN responses USING (site_name)
WHERE site_name IS NOT NULL
GROUP BY site_name
