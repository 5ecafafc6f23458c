FROM order_items WHERE created_at >= '2025-06-09' AND created_at < '2025-06-10'
