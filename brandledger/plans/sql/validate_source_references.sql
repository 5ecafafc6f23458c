WITH checked(child, value, is_known) AS (
    SELECT 'hourly_sales.listing_id', listing_id, listing_id IN (SELECT listing_id FROM listings)
    FROM hourly_sales
    UNION ALL
    SELECT
        'seller_listings.catalog_listing_id',
        catalog_listing_id,
        catalog_listing_id IN (SELECT listing_id FROM listings)
    FROM seller_listings
    UNION ALL
    SELECT 'listing_prices.l_id', l_id::VARCHAR, l_id IN (SELECT id FROM listings)
    FROM listing_prices
    UNION ALL
    SELECT 'listings.product_id', product_id::VARCHAR, product_id IN (SELECT id FROM products)
    FROM listings
    UNION ALL
    SELECT
        'products.partner_id',
        partner_id::VARCHAR,
        partner_id IN (SELECT catalog_brand_id FROM brand_hierarchy WHERE is_terminal_level)
    FROM products
    UNION ALL
    SELECT
        'brand_assignments.vendor_id',
        vendor_id::VARCHAR,
        vendor_id IN (SELECT id FROM brand_hierarchy)
    FROM brand_assignments
    UNION ALL
    SELECT 'order_items.order_id', order_id::VARCHAR, order_id IN (SELECT id FROM order_headers)
    FROM order_items
    UNION ALL
    SELECT 'order_headers.id', id::VARCHAR, id IN (SELECT order_id FROM order_items)
    FROM order_headers
    UNION ALL
    SELECT
        'order_items.seller_listing_id',
        seller_listing_id::VARCHAR,
        seller_listing_id IN (SELECT id FROM seller_listings)
    FROM order_items
    UNION ALL
    SELECT 'demand_forecasts.master_id', master_id, master_id IN (SELECT master_id FROM products)
    FROM demand_forecasts
    UNION ALL
    SELECT 'daily_inventories.master_id', master_id, master_id IN (SELECT master_id FROM products)
    FROM daily_inventories
)
SELECT
    child,
    count(checked.child) AS row_count,
    count(checked.child) - count(value) AS null_rows,
    count(value) FILTER (is_known IS NOT TRUE) AS orphan_rows,
    count(DISTINCT value) FILTER (is_known IS NOT TRUE) AS orphan_keys
FROM unnest([
    'hourly_sales.listing_id', 'seller_listings.catalog_listing_id', 'listing_prices.l_id',
    'listings.product_id', 'products.partner_id', 'brand_assignments.vendor_id',
    'order_items.order_id', 'order_headers.id', 'order_items.seller_listing_id',
    'demand_forecasts.master_id', 'daily_inventories.master_id'
]) names(child)
LEFT JOIN checked USING (child)
GROUP BY child
