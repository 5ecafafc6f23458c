-- uses: item_sale_rows
SELECT
    master_id,
    revenue,
    row_number() OVER ranking AS revenue_rank,
    sum(revenue) OVER ranking / sum(revenue) OVER () AS cumulative_share,
    CASE
        WHEN sum(revenue) OVER ranking - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
        WHEN sum(revenue) OVER ranking - revenue < 0.95 * sum(revenue) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (
    SELECT master_id, sum(converted_revenue) AS revenue
    FROM item_sale_rows WHERE order_date BETWEEN '2025-02-09' AND '2026-02-07' GROUP BY ALL
)
WHERE revenue > 0
WINDOW ranking AS (ORDER BY revenue DESC, master_id)
