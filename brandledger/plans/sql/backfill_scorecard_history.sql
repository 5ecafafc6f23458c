-- uses: daily_brand_sales
WITH weeks AS (
    SELECT
        sunday::DATE AS week_start,
        week_start + 6 AS saturday,
        (saturday - INTERVAL 1 YEAR)::DATE AS year_ago
    FROM generate_series(DATE '2025-01-05', DATE '2026-02-01', INTERVAL 7 DAY) sundays(sunday)
), flagged AS (
    SELECT
        *,
        order_date BETWEEN week_start AND saturday AS in_week,
        order_date BETWEEN week_start - 35 AND saturday AS in_trailing,
        order_date + 364 BETWEEN week_start - 35 AND saturday AS in_trailing_yoy,
        year(order_date) = year(saturday) AND order_date <= saturday AS in_ytd,
        year(order_date) = year(year_ago) AND order_date <= year_ago AS in_ytd_yoy
    FROM daily_brand_sales, weeks
)
SELECT
    catalog_brand,
    week_start,
    ifnull(sum(converted_revenue) FILTER (in_week), 0) AS week_rev,
    ifnull(sum(quantity_sold) FILTER (in_week), 0)::BIGINT AS week_units,
    ifnull(sum(quantity_sold) FILTER (in_trailing), 0) / 6 AS units_run_rate,
    ifnull(sum(quantity_sold) FILTER (in_trailing_yoy), 0) / 6 AS units_run_rate_yoy,
    ifnull(sum(quantity_sold) FILTER (in_ytd), 0)::BIGINT AS ytd_units,
    ifnull(sum(quantity_sold) FILTER (in_ytd_yoy), 0)::BIGINT AS ytd_units_yoy
FROM flagged
WHERE catalog_brand IS NOT NULL
GROUP BY catalog_brand, week_start
