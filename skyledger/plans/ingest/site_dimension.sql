WITH checked AS (
    SELECT *, CASE
        WHEN coalesce(trim(site_name, ' '), '') = '' THEN 'no_name'
        WHEN latitude IS NULL OR longitude IS NULL THEN 'bad_number'
        WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'out_of_range'
    END AS fault
    FROM $typed_sites
)
SELECT * EXCLUDE (fault), coalesce(fault, if(EXISTS (
    FROM checked other
    WHERE other.fault IS NULL AND other.site_name = site.site_name
        AND (other.latitude <> site.latitude OR other.longitude <> site.longitude)
), 'conflict', 'ok')) AS status
FROM checked site
