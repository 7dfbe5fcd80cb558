WITH words AS (
    SELECT doc_id, unnest(split) AS word, generate_subscripts(split, 1) AS position
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS split FROM documents)
), fours AS (
    SELECT *, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w || ' ' || lead(word, 3) OVER w AS four
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY position)
), thirteens AS (
    SELECT doc_id, word, position,
        four || ' ' || lead(four, 4) OVER w || ' ' || lead(four, 8) OVER w || ' ' || lead(word, 12) OVER w AS wording
    FROM fours WINDOW w AS (PARTITION BY doc_id ORDER BY position)
), judged AS (
    SELECT doc_id, word, position, wording IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY wording) AS repeats
    FROM thirteens
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY position ROWS 12 PRECEDING) AS removed FROM judged
), spans AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY position) AS opens FROM covered
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), '')) AS kept_sha256,
    count(*) FILTER (opens) AS n_spans
FROM documents LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
