-- uses: attribute_sales
WITH periods(period, since, through, prior_since, prior_through) AS (
    VALUES
        ('last_week', DATE '2026-02-01', DATE '2026-02-07', DATE '2025-02-02', DATE '2025-02-08'),
        ('trailing', DATE '2025-12-28', DATE '2026-02-07', DATE '2024-12-29', DATE '2025-02-08'),
        ('ytd', DATE '2026-01-01', DATE '2026-02-07', DATE '2025-01-01', DATE '2025-02-07')
), flagged AS (
    SELECT
        *,
        order_date BETWEEN since AND through AS is_now,
        order_date BETWEEN prior_since AND prior_through AS is_prior
    FROM attribute_sales, periods
)
SELECT
    period,
    catalog_brand,
    coalesce(sum(converted_revenue) FILTER (is_now), 0) AS rev,
    coalesce(sum(quantity) FILTER (is_now), 0)::BIGINT AS units,
    coalesce(sum(converted_revenue) FILTER (is_prior), 0) AS prior_rev,
    coalesce(sum(quantity) FILTER (is_prior), 0)::BIGINT AS prior_units,
    rev / nullif(prior_rev, 0) - 1 AS rev_growth,
    units / nullif(prior_units, 0) - 1 AS units_growth
FROM flagged
GROUP BY period, catalog_brand
