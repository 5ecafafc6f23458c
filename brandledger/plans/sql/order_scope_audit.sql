-- uses: joined_order_lines
SELECT
    outcome, status, count(*) AS row_count, count(DISTINCT order_id) AS order_count,
    sum(ordered_quantity)::BIGINT AS ordered_units
FROM joined_order_lines
GROUP BY ALL
