-- The lake with NaN and infinity as null, and with the day of each observed_at.
SELECT
    COLUMNS(lambda name: NOT regexp_matches(name, '(itude|celsius|mps|mm|hours)\z')),
    CASE WHEN isfinite(COLUMNS('.*(?:itude|celsius|mps|mm|hours)\z'))
        THEN COLUMNS('.*(?:itude|celsius|mps|mm|hours)\z') END AS "\0",
    timezone('Asia/Ho_Chi_Minh', observed_at)::DATE AS observed_on
FROM lake_observations
