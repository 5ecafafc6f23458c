-- uses: local_order_states
SELECT order_id, order_date_pst, channel, status
FROM local_order_states
WHERE order_date_pst >= DATE '2025-11-01'
