WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
), lines AS (
    SELECT *, translate(trim(line, E' \t\n\f\r' || chr(11)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT row_id, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS n FROM texts)
), repeated AS (
    SELECT key, max(doc_id) AS keeper
    FROM (SELECT DISTINCT key, doc_id FROM lines WHERE length(key) >= 20)
    GROUP BY key
    HAVING count(*) >= 3
), judged AS (
    SELECT lines.*, repeated.key IS NOT NULL AND keeper IS DISTINCT FROM doc_id AS dropped
    FROM lines LEFT JOIN repeated ON lines.key = repeated.key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY n) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY row_id, doc_id
