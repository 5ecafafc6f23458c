-- uses: canonicalize_brands
WITH known AS (
    SELECT DISTINCT catalog_brand AS brand FROM canonicalize_brands WHERE origin = 'catalog'
), unmatched AS (
    SELECT catalog_brand AS partner FROM canonicalize_brands WHERE partner IS NOT NULL
    EXCEPT
    FROM known
), pairs AS (
    -- DuckDB counts edits in bytes, so each pair is rewritten in a one-byte alphabet of its own.
    SELECT
        partner,
        brand,
        lower(trim(partner, ' ')) AS typed,
        lower(trim(brand, ' ')) AS meant,
        array_to_string(list_sort(list_distinct(string_split(typed || meant, ''))), '') AS letters,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes
    FROM unmatched, known
), near AS (
    SELECT
        partner,
        brand,
        levenshtein(translate(typed, letters, bytes), translate(meant, letters, bytes)) AS edits
    FROM pairs
    WHERE edits <= 2
)
SELECT partner, first(brand ORDER BY edits, brand) AS suggested_brand, min(edits)::INT AS distance
FROM unmatched LEFT JOIN near USING (partner)
GROUP BY partner
