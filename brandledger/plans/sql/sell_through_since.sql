-- uses: sell_through_rows
SELECT
    order_date,
    catalog_brand,
    sum(converted_revenue) AS converted_revenue,
    sum(quantity)::BIGINT AS quantity_sold
FROM sell_through_rows
WHERE order_date >= DATE '2025-11-01'
GROUP BY ALL
