-- uses: merged_terminal_brands
SELECT
    date_trunc('month', order_date)::DATE AS month_start,
    CASE
        WHEN sale.listing_id IS NULL THEN 'no_listing_id'
        WHEN listings.listing_id IS NULL THEN 'unknown_listing'
        WHEN products.id IS NULL THEN 'unknown_product'
        WHEN brand.partner_id IS NULL THEN 'no_terminal_brand'
        ELSE 'unnamed_brand'
    END AS reason,
    count(*) AS row_count,
    count(DISTINCT sale.listing_id) AS listing_count,
    ifnull(sum(converted_revenue), 0) AS revenue,
    ifnull(sum(quantity), 0)::BIGINT AS units
FROM hourly_sales sale
LEFT JOIN listings ON listings.listing_id = sale.listing_id
LEFT JOIN listing_prices ON l_id = listings.id
LEFT JOIN products ON products.id = product_id
LEFT JOIN merged_terminal_brands brand ON brand.partner_id = products.partner_id
WHERE sale.country_code IN ('US', 'CA', 'MX', 'BR') AND catalog_brand IS NULL
GROUP BY ALL
