FROM hourly_sales
WHERE country_code = 'US' AND order_date::DATE BETWEEN DATE '2025-12-22' AND DATE '2026-02-08'
