-- Every message with its payload as JSON, or null unless that is one whole object.
SELECT *, CASE WHEN json_type(any_json) = 'OBJECT' THEN any_json END AS doc
FROM (SELECT *, TRY_CAST(try(decode(payload)) AS JSON) AS any_json FROM weather_messages)
