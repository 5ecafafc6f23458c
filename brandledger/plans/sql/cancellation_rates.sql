-- uses: current_order_states, restore_ordered_values
SELECT
    date_trunc('week', order_date_pst + 1)::DATE - 1 AS week_start,
    channel,
    vendor_name,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) FILTER (is_canceled) AS canceled_orders,
    sum(ordered_quantity)::BIGINT AS ordered_units,
    sum(if(is_canceled, ordered_quantity, 0))::BIGINT AS canceled_units,
    canceled_orders / order_count AS order_rate,
    canceled_units / nullif(ordered_units, 0) AS unit_rate
FROM current_order_states
JOIN restore_ordered_values USING (order_id)
JOIN (SELECT DISTINCT id, vendor_name FROM seller_listings) seller ON seller.id = seller_listing_id
WHERE purchase_date IS NOT NULL AND vendor_name IS NOT NULL
GROUP BY week_start, channel, vendor_name
