-- uses: attribute_sales
SELECT
    grouping(month_start, catalog_brand, country_code)::INT AS rolled_up,
    month_start, catalog_brand, country_code,
    coalesce(sum(converted_revenue), 0) AS revenue,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    count(DISTINCT listing_id) AS listing_count
FROM (SELECT *, date_trunc('month', order_date)::DATE AS month_start FROM attribute_sales)
GROUP BY CUBE (month_start, catalog_brand, country_code)
HAVING count(*) > 0
