-- uses: owned_stock_history, merged_terminal_brands, attribute_sales
WITH branded AS (
    SELECT *, date_trunc('month', snapshot_date)::DATE AS month_start
    FROM owned_stock_history JOIN products USING (master_id)
    JOIN merged_terminal_brands USING (partner_id)
    WHERE catalog_brand IS NOT NULL
), held AS (
    SELECT catalog_brand, region_code, month_start, count(DISTINCT snapshot_date) AS stock_days,
        ifnull(sum(quantity), 0) AS unit_days, ifnull(sum(inventory_value_usd), 0) AS dollar_days
    FROM branded
    GROUP BY ALL
), sold AS (
    SELECT days.catalog_brand, region_code, month_start,
        sum(quantity) AS units, sum(converted_revenue) AS earned
    FROM (SELECT DISTINCT catalog_brand, region_code, month_start, snapshot_date FROM branded) days
    JOIN attribute_sales sales ON sales.catalog_brand = days.catalog_brand
        AND country_code = region_code AND order_date = snapshot_date
    GROUP BY ALL
)
SELECT catalog_brand, region_code, month_start, stock_days,
    unit_days / stock_days AS avg_units,
    dollar_days / stock_days AS avg_value_usd,
    ifnull(units, 0)::BIGINT AS sold_units,
    ifnull(earned, 0) AS revenue,
    if(unit_days > 0, 365 * sold_units / unit_days, NULL) AS annual_turns,
    if(sold_units > 0, unit_days / sold_units, NULL) AS days_of_stock,
    if(dollar_days > 0, 365 * revenue / dollar_days, NULL) AS annual_revenue_per_stock_usd
FROM held LEFT JOIN sold USING (catalog_brand, region_code, month_start)
