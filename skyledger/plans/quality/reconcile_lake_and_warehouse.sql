WITH stored AS (SELECT city_id, observed_at, count(*) AS facts FROM weather_measurements GROUP BY ALL)
SELECT
    city_id,
    timezone('Asia/Ho_Chi_Minh', observed_at)::DATE AS local_date,
    count(*) FILTER (row_id IS NOT NULL AND facts IS NOT NULL) AS in_both,
    count(*) FILTER (facts IS NULL) AS only_in_lake,
    count(*) FILTER (row_id IS NULL) AS only_in_warehouse,
    count(*) FILTER (facts IS NULL AND hour(timezone('Asia/Ho_Chi_Minh', observed_at)) = 23) AS missed_last_hour,
    coalesce(sum(facts - 1), 0)::BIGINT AS surplus_facts
FROM $readings FULL JOIN stored USING (city_id, observed_at)
GROUP BY ALL
