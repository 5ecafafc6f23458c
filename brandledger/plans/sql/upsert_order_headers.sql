-- uses: current_order_states
SELECT order_id AS id, purchase_date, channel, status, updated_at FROM current_order_states
