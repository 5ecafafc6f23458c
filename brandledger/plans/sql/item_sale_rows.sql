SELECT master_id, order_date::DATE AS order_date, country_code, converted_revenue, quantity
FROM hourly_sales
JOIN (
    SELECT DISTINCT listing_id, master_id FROM listings JOIN products ON products.id = product_id
) USING (listing_id)
WHERE master_id IS NOT NULL
