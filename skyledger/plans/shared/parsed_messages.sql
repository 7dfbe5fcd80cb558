-- Every message with its declared fields. A field of another type is null.
WITH typed AS (
    SELECT
        message_id,
        path,
        json_type(doc, path) AS kind,
        json_extract_string(doc, path) AS spelled,
        CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(spelled AS BIGINT) END AS long,
        TRY_CAST(long AS INTEGER) AS whole,
        CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(TRY_CAST(spelled AS DOUBLE))
            THEN TRY_CAST(spelled AS DOUBLE) END AS number,
        CASE WHEN kind = 'VARCHAR' OR number IS NOT NULL THEN spelled END AS text
    FROM (
        SELECT message_id, doc, unnest([
            '/coord/lon', '/coord/lat', '/weather/0/id', '/weather/0/main', '/weather/0/description',
            '/weather/0/icon', '/base', '/main/temp', '/main/feels_like', '/main/temp_min', '/main/temp_max',
            '/main/pressure', '/main/humidity', '/main/sea_level', '/main/grnd_level', '/visibility',
            '/wind/speed', '/wind/deg', '/wind/gust', '/rain/1h', '/clouds/all', '/dt', '/sys/type', '/sys/id',
            '/sys/country', '/sys/sunrise', '/sys/sunset', '/timezone', '/id', '/name', '/cod'
        ]) AS path
        FROM $documents
    )
),
fields AS (
    SELECT
        message_id,
        max(number) FILTER (path = '/coord/lon') AS coord_lon,
        max(number) FILTER (path = '/coord/lat') AS coord_lat,
        max(whole) FILTER (path = '/weather/0/id') AS weather_id,
        max(text) FILTER (path = '/weather/0/main') AS weather_main,
        max(text) FILTER (path = '/weather/0/description') AS weather_description,
        max(text) FILTER (path = '/weather/0/icon') AS weather_icon,
        max(text) FILTER (path = '/base') AS base,
        max(number) FILTER (path = '/main/temp') AS main_temp,
        max(number) FILTER (path = '/main/feels_like') AS main_feels_like,
        max(number) FILTER (path = '/main/temp_min') AS main_temp_min,
        max(number) FILTER (path = '/main/temp_max') AS main_temp_max,
        max(whole) FILTER (path = '/main/pressure') AS main_pressure,
        max(whole) FILTER (path = '/main/humidity') AS main_humidity,
        max(whole) FILTER (path = '/main/sea_level') AS main_sea_level,
        max(whole) FILTER (path = '/main/grnd_level') AS main_grnd_level,
        max(whole) FILTER (path = '/visibility') AS visibility,
        max(number) FILTER (path = '/wind/speed') AS wind_speed,
        max(whole) FILTER (path = '/wind/deg') AS wind_deg,
        max(number) FILTER (path = '/wind/gust') AS wind_gust,
        max(number) FILTER (path = '/rain/1h') AS rain_1h,
        max(whole) FILTER (path = '/clouds/all') AS clouds_all,
        max(long) FILTER (path = '/dt') AS dt,
        max(whole) FILTER (path = '/sys/type') AS sys_type,
        max(whole) FILTER (path = '/sys/id') AS sys_id,
        max(text) FILTER (path = '/sys/country') AS sys_country,
        max(long) FILTER (path = '/sys/sunrise') AS sys_sunrise,
        max(long) FILTER (path = '/sys/sunset') AS sys_sunset,
        max(whole) FILTER (path = '/timezone') AS timezone_seconds,
        max(long) FILTER (path = '/id') AS city_id,
        max(text) FILTER (path = '/name') AS city_name,
        max(whole) FILTER (path = '/cod') AS cod
    FROM typed
    GROUP BY message_id
)
SELECT
    * EXCLUDE (any_json, doc),
    doc IS NOT NULL AS is_object,
    CASE WHEN json_type(doc, '/weather') = 'ARRAY' THEN json_array_length(doc, '/weather')::INT END AS weather_entries
FROM $documents JOIN fields USING (message_id)
