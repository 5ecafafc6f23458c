-- uses: attribute_sales
SELECT
    date_trunc('week', order_date + 1)::DATE - 1 AS week_start_date,
    catalog_brand,
    sum(converted_revenue) AS revenue,
    sum(quantity)::BIGINT AS units
FROM attribute_sales
GROUP BY ALL
