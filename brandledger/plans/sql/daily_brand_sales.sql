-- uses: attribute_sales
SELECT
    order_date,
    catalog_brand,
    sum(converted_revenue) AS converted_revenue,
    sum(quantity)::BIGINT AS quantity_sold
FROM attribute_sales
GROUP BY ALL
