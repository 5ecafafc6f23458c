-- uses: attribute_sales
WITH listing AS (
    SELECT
        catalog_brand,
        coalesce(sum(converted_revenue) FILTER (year(order_date) = 2025), 0) AS r0,
        coalesce(sum(converted_revenue) FILTER (year(order_date) = 2026), 0) AS r1,
        coalesce(sum(quantity) FILTER (year(order_date) = 2025), 0) AS q0,
        coalesce(sum(quantity) FILTER (year(order_date) = 2026), 0) AS q1
    FROM attribute_sales
    WHERE order_date BETWEEN '2025-01-01' AND '2025-02-07'
        OR order_date BETWEEN '2026-01-01' AND '2026-02-07'
    GROUP BY catalog_brand, listing_id
), split AS (
    -- The quotient is cut to tenths of a cent, which is exact enough to round to cents.
    SELECT
        *,
        if(q0 > 0 AND q1 > 0, round((((q1 - q0) * (r0 * 1000)::HUGEINT) // q0)::BIGINT * 0.001, 2),
            NULL) AS volume
    FROM listing
)
SELECT
    catalog_brand,
    sum(r0) AS prior_rev,
    sum(r1) AS current_rev,
    coalesce(sum(volume), 0) AS volume_effect,
    coalesce(sum(r1 - r0 - volume), 0) AS price_effect,
    sum(if(volume IS NULL AND q1 > 0, r1 - r0, 0)) AS new_effect,
    sum(if(volume IS NULL AND q1 <= 0, r1 - r0, 0)) AS lost_effect
FROM split
GROUP BY catalog_brand
