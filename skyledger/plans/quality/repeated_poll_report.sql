SELECT
    city_id,
    count(*) AS messages,
    count(DISTINCT dt) AS observations,
    count(*) - count(DISTINCT payload) AS exact_resends,
    count(DISTINCT dt) FILTER (temperatures > 1) AS revised_observations,
    (messages - observations) / messages AS repeat_share
FROM (SELECT *, count(DISTINCT main_temp) OVER (PARTITION BY city_id, dt) AS temperatures FROM $valid_messages)
GROUP BY city_id
