WITH marked AS (
    SELECT
        *,
        order_date > lag(order_date) OVER (PARTITION BY listing_id ORDER BY order_date)
            + INTERVAL 168 HOUR AS after_gap
    FROM hourly_sales
    WHERE quantity > 0 AND listing_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT
    listing_id,
    min(order_date) AS first_sale,
    max(order_date) AS last_sale,
    count(*) AS sale_rows,
    sum(quantity)::BIGINT AS units
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY listing_id ORDER BY order_date)
    AS gaps_before FROM marked)
GROUP BY listing_id, gaps_before
