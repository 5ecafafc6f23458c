-- Each document's size, and its source's size and target in a mix of 150% of all words. Sources
-- whose share exceeds twice their size stop there, and the others share the rest, again and again.
WITH RECURSIVE sizes AS (
    SELECT doc_id, source,
        len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM sizes
    GROUP BY source
), shares AS (
    SELECT 0 AS turn, source, source_size, weight,
        1.5::DOUBLE * sum(source_size) OVER () * weight / sum(weight) OVER () AS target
    FROM sources
    UNION ALL
    SELECT turn + 1, source, source_size, weight,
        if(is_full, 2 * source_size, target + excess * weight / open_weight)
    FROM (
        SELECT *, target >= 2 * source_size AS is_full,
            sum(greatest(target - 2 * source_size, 0)) OVER () AS excess,
            sum(weight) FILTER (target < 2 * source_size) OVER () AS open_weight
        FROM shares
    )
    WHERE excess > 0
)
SELECT doc_id, size, source_size, target
FROM sizes JOIN shares ON sizes.source IS NOT DISTINCT FROM shares.source
WHERE turn = (SELECT max(turn) FROM shares)
