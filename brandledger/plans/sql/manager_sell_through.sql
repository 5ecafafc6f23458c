-- uses: sell_through_rows
SELECT
    week_start,
    CASE grouping(director_of_ecommerce, ecommerce_manager)
        WHEN 0 THEN 'manager' WHEN 1 THEN 'director' ELSE 'all'
    END AS tier,
    director_of_ecommerce,
    ecommerce_manager,
    coalesce(sum(converted_revenue), 0) AS converted_revenue,
    coalesce(sum(quantity), 0)::BIGINT AS quantity_sold,
    count(DISTINCT catalog_brand) AS brand_count
FROM (SELECT *, date_trunc('week', order_date)::DATE AS week_start FROM sell_through_rows)
WHERE order_date BETWEEN DATE '2025-12-22' AND DATE '2026-02-08'
GROUP BY week_start, ROLLUP (director_of_ecommerce, ecommerce_manager)
