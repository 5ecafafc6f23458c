SELECT
    origin,
    raw_brand,
    coalesce(
        list_filter(['Quolvane', 'Ortrenza'],
            lambda word: starts_with(lower(raw_brand), lower(word)))[1],
        raw_brand
    ) AS catalog_brand,
    row_count
FROM (
    SELECT 'catalog' AS origin, catalog_brand AS raw_brand, count(*) AS row_count
    FROM brand_hierarchy WHERE is_terminal_level GROUP BY catalog_brand
    UNION ALL
    SELECT 'plan', partner, count(*) FROM finance_plans GROUP BY partner
)
