-- uses: plan_months, attribute_sales
SELECT
    *,
    actual_units / nullif(planned_units, 0) AS attainment,
    sum(actual_units) OVER so_far / nullif(sum(planned_units) OVER so_far, 0) AS ytd_attainment
FROM (
    SELECT
        scenario,
        catalog_brand,
        month_start,
        ifnull(planned_units, 0) AS planned_units,
        ifnull(sold, 0) AS actual_units
    FROM plan_months
    LEFT JOIN (
        SELECT
            catalog_brand,
            date_trunc('month', order_date)::DATE AS month_start,
            sum(quantity)::BIGINT AS sold
        FROM attribute_sales GROUP BY ALL
    ) USING (catalog_brand, month_start)
    WHERE catalog_brand IS NOT NULL AND month_start <= DATE '2026-01-01'
)
WINDOW so_far AS (PARTITION BY scenario, catalog_brand, year(month_start) ORDER BY month_start)
