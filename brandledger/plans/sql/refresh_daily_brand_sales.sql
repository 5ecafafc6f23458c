-- uses: listing_brand_map
SELECT
    order_date::DATE AS order_date,
    catalog_brand,
    sum(converted_revenue) AS converted_revenue,
    sum(quantity)::BIGINT AS quantity_sold,
    max(CASE WHEN loaded_at >= '2026-02-01' THEN 3 WHEN loaded_at >= '2026-01-01' THEN 2 ELSE 1 END)
        AS last_batch
FROM hourly_sales LEFT JOIN listing_brand_map USING (listing_id)
WHERE order_date IS NOT NULL AND country_code IN ('US', 'CA', 'MX', 'BR')
GROUP BY ALL
