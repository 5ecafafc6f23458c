-- uses: listing_brand_map
SELECT
    order_date::DATE AS order_date,
    listing_id,
    country_code,
    catalog_brand,
    converted_revenue,
    quantity
FROM hourly_sales LEFT JOIN listing_brand_map USING (listing_id)
WHERE country_code IN ('US', 'CA', 'MX', 'BR')
