-- uses: current_order_states
SELECT
    channel,
    order_date_pst,
    count(*) AS order_count,
    count(*) FILTER (is_open) AS open_orders,
    min(purchase_date) FILTER (is_open) AS oldest_open_purchase
FROM (SELECT *, status IN ('Pending', 'Unshipped', 'PartiallyShipped')
    AS is_open FROM current_order_states)
GROUP BY ALL
