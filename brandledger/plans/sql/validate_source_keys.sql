WITH checked(table_name, key, whole_row) AS (
    SELECT 'listings', [listing_id], to_json(t) FROM listings t
    UNION ALL
    SELECT 'listing_prices', [l_id, marketplace_id, seller_id]::VARCHAR[], to_json(t)
    FROM listing_prices t
    UNION ALL
    SELECT 'products', [master_id], to_json(t) FROM products t
    UNION ALL
    SELECT 'brand_hierarchy', [catalog_brand_id::VARCHAR], to_json(t)
    FROM brand_hierarchy t
    WHERE is_terminal_level
    UNION ALL
    SELECT 'brand_assignments', [vendor_id::VARCHAR, country_code], to_json(t)
    FROM brand_assignments t
    UNION ALL
    SELECT 'seller_listings', [id::VARCHAR], to_json(t) FROM seller_listings t
    UNION ALL
    SELECT 'order_headers', [id::VARCHAR], to_json(t) FROM order_headers t
    UNION ALL
    SELECT 'demand_forecasts', [master_id, marketplace_id::VARCHAR, week_start::VARCHAR], to_json(t)
    FROM demand_forecasts t WHERE effective_end_date IS NULL
    UNION ALL
    SELECT
        'daily_inventories',
        [snapshot_date::VARCHAR, master_id, region_code, subsidiary_entity, stock_condition],
        to_json(t)
    FROM daily_inventories t
), keys AS (
    SELECT
        table_name,
        list_count(key) < len(key) AS has_null,
        count(*) AS copies,
        count(DISTINCT whole_row) AS variants
    FROM checked GROUP BY table_name, key
)
SELECT
    table_name,
    ifnull(sum(copies), 0)::BIGINT AS row_count,
    ifnull(sum(copies) FILTER (has_null), 0)::BIGINT AS null_key_rows,
    count(*) FILTER (NOT has_null AND copies > 1) AS repeated_keys,
    ifnull(sum(copies - 1) FILTER (NOT has_null), 0)::BIGINT AS surplus_rows,
    count(*) FILTER (NOT has_null AND variants > 1) AS conflicting_keys
FROM unnest([
    'listings', 'listing_prices', 'products', 'brand_hierarchy', 'brand_assignments',
    'seller_listings', 'order_headers', 'demand_forecasts', 'daily_inventories'
]) names(table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
