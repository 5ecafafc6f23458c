-- uses: daily_brand_sales
WITH grid AS (
    SELECT catalog_brand, day::DATE AS order_date
    FROM (SELECT DISTINCT catalog_brand FROM daily_brand_sales WHERE catalog_brand IS NOT NULL),
        generate_series(DATE '2025-11-01' - 56, DATE '2026-02-10', INTERVAL 1 DAY) days(day)
), filled AS (
    SELECT catalog_brand, order_date, coalesce(quantity_sold, 0) AS units
    FROM grid LEFT JOIN daily_brand_sales USING (catalog_brand, order_date)
)
SELECT
    today.*,
    median(past.units::DOUBLE) AS median_units,
    mad(past.units::DOUBLE) AS median_deviation
FROM filled today
JOIN filled past
    ON past.catalog_brand = today.catalog_brand
    AND today.order_date - past.order_date IN (7, 14, 21, 28, 35, 42, 49, 56)
WHERE today.order_date >= DATE '2025-11-01'
GROUP BY today.catalog_brand, today.order_date, today.units
HAVING abs(today.units - median_units) > 5 * greatest(median_deviation, 1)
