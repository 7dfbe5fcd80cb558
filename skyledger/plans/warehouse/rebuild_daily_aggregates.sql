WITH facts AS (
    SELECT *, observed_on AS aggregate_date
    FROM $stored_facts
    QUALIFY measurement_id = min(measurement_id) OVER (PARTITION BY city_id, observed_at)
)
SELECT * FROM $fitting_aggregates
