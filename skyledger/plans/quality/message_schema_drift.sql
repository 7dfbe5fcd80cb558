WITH outer_fields AS (
    SELECT message_id, received_at, unnest(map_entries(doc::MAP(VARCHAR, JSON)), recursive := true) FROM $documents
),
inner_fields AS (
    SELECT message_id, received_at, key AS parent, unnest(map_entries(value::MAP(VARCHAR, JSON))) AS member
    FROM outer_fields
    WHERE json_type(value) = 'OBJECT'
)
SELECT
    key AS field_path,
    CASE coalesce(json_type(value), 'NULL')
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'DOUBLE' THEN if(regexp_full_match(value, '-?[0-9]+'), 'integer', 'float')
        WHEN 'BIGINT' THEN 'integer'
        WHEN 'UBIGINT' THEN 'integer'
        WHEN 'NULL' THEN 'null'
        ELSE lower(json_type(value))
    END AS json_type,
    count(DISTINCT message_id) AS messages,
    min(received_at) AS first_received_at,
    max(received_at) AS last_received_at,
    key IN (
        'coord', 'coord.lon', 'coord.lat', 'weather', 'base', 'main', 'main.temp', 'main.feels_like',
        'main.temp_min', 'main.temp_max', 'main.pressure', 'main.humidity', 'main.sea_level', 'main.grnd_level',
        'visibility', 'wind', 'wind.speed', 'wind.deg', 'wind.gust', 'rain', 'rain.1h', 'clouds', 'clouds.all',
        'dt', 'sys', 'sys.type', 'sys.id', 'sys.country', 'sys.sunrise', 'sys.sunset', 'timezone', 'id', 'name', 'cod'
    ) AS declared
FROM (
    FROM outer_fields
    UNION ALL
    SELECT message_id, received_at, parent || '.' || member.key, member.value FROM inner_fields
)
GROUP BY ALL
