-- uses: attribute_sales
SELECT
    catalog_brand,
    (row_number() OVER (PARTITION BY catalog_brand ORDER BY abs(current_rev - prior_rev) DESC,
        listing_id))::INT AS mover_rank,
    listing_id, current_rev, prior_rev, current_rev - prior_rev AS rev_change
FROM (
    SELECT
        catalog_brand,
        listing_id,
        coalesce(sum(converted_revenue)
            FILTER (order_date BETWEEN '2025-12-28' AND '2026-02-07'), 0) AS current_rev,
        coalesce(sum(converted_revenue)
            FILTER (order_date BETWEEN '2024-12-29' AND '2025-02-08'), 0) AS prior_rev
    FROM attribute_sales
    GROUP BY ALL
)
WHERE catalog_brand IS NOT NULL AND current_rev <> prior_rev
QUALIFY mover_rank <= 5
