-- uses: attribute_sales
SELECT
    date_trunc('month', order_date)::DATE AS month_start,
    catalog_brand,
    sum(greatest(quantity, 0))::BIGINT AS gross_units,
    -sum(least(quantity, 0))::BIGINT AS returned_units,
    sum(greatest(converted_revenue, 0)) AS gross_rev,
    -sum(least(converted_revenue, 0)) AS refunded_rev,
    returned_units / nullif(gross_units, 0) AS return_rate
FROM attribute_sales
GROUP BY month_start, catalog_brand
