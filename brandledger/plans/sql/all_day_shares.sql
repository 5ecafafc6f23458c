-- uses: daily_brand_sales
SELECT
    catalog_brand,
    date_trunc('month', order_date)::DATE AS sales_month,
    day_of_month::INT AS day_of_month,
    CASE WHEN sum(quantity_sold) > 0 THEN
        ifnull(sum(quantity_sold)
            FILTER (catalog_brand IS NOT NULL AND day(order_date) = day_of_month), 0)
        / sum(quantity_sold)
    END AS share_brand
FROM daily_brand_sales
JOIN range(1, 32) days(day_of_month) ON day_of_month <= day(last_day(order_date))
GROUP BY catalog_brand, sales_month, days.day_of_month
