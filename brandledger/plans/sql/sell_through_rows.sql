-- uses: enrich_listings
SELECT
    order_date::DATE AS order_date, catalog_brand, director_of_ecommerce, ecommerce_manager,
    converted_revenue, quantity
FROM hourly_sales JOIN enrich_listings USING (listing_id)
WHERE hourly_sales.country_code = 'US' AND marketplace = 'Zembrio'
