-- uses: sell_through_since
FROM sell_through_since WHERE order_date BETWEEN DATE '2025-12-22' AND DATE '2026-02-08'
