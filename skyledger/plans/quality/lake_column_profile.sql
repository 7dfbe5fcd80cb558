SELECT
    local_date,
    measure,
    count(*) AS lake_rows,
    count(*) - count(reading) AS null_values,
    count(*) FILTER (reading = 0) AS zero_values,
    min(reading) AS min_value,
    max(reading) AS max_value,
    avg(reading) AS mean_value,
    stddev_pop(reading) AS stddev_value
FROM (SELECT local_date, COLUMNS('.*_(?:celsius|hpa|percent|mps|deg|mm)')::DOUBLE AS "\0" FROM $lake)
UNPIVOT INCLUDE NULLS (reading FOR measure IN (COLUMNS(* EXCLUDE (local_date))))
WHERE local_date IS NOT NULL
GROUP BY ALL
