-- uses: local_order_states
FROM local_order_states
WHERE order_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST, channel DESC NULLS LAST,
        purchase_date DESC NULLS LAST
)
