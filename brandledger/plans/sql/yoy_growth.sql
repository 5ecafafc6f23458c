-- uses: weekly_actuals
SELECT
    *,
    revenue / nullif(revenue_yoy, 0) - 1 AS revenue_yoy_pct,
    units / nullif(units_yoy, 0) - 1 AS units_yoy_pct
FROM (
    SELECT
        coalesce(later.catalog_brand, earlier.catalog_brand) AS catalog_brand,
        coalesce(later.week_start_date, earlier.week_start_date + 364) AS week_start,
        coalesce(later.revenue, 0) AS revenue,
        coalesce(later.units, 0) AS units,
        coalesce(earlier.revenue, 0) AS revenue_yoy,
        coalesce(earlier.units, 0) AS units_yoy
    FROM weekly_actuals later
    FULL JOIN weekly_actuals earlier
        ON earlier.catalog_brand IS NOT DISTINCT FROM later.catalog_brand
        AND earlier.week_start_date + 364 = later.week_start_date
)
WHERE week_start BETWEEN DATE '2025-02-09' AND DATE '2026-02-01'
