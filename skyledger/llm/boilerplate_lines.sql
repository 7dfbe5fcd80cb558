WITH lines AS (
    SELECT doc_id, source, line, position, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS wording
    FROM documents, unnest(string_split(nullif(text, ''), chr(10))) WITH ORDINALITY AS split(line, position)
), boilerplate AS (
    SELECT source, wording, true AS dropped
    FROM lines JOIN (SELECT source, count(*) AS site_pages FROM documents GROUP BY source) USING (source)
    WHERE wording <> ''
    GROUP BY source, wording, site_pages
    HAVING count(DISTINCT doc_id) >= 5 AND count(DISTINCT doc_id) / site_pages > 0.02
), cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped_lines,
        string_agg(line, chr(10) ORDER BY position) FILTER (dropped IS NULL) AS kept
    FROM lines LEFT JOIN boilerplate USING (source, wording)
    GROUP BY doc_id
)
SELECT doc_id, source, coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped_lines, 0) AS n_dropped_lines,
    CASE WHEN text IS NOT NULL THEN coalesce(kept, '') END AS text
FROM documents LEFT JOIN cleaned USING (doc_id)
