SELECT
    order_date, listing_id, country_code, converted_revenue, quantity,
    day BETWEEN '2026-02-01' AND '2026-02-07' AS in_last_week,
    day BETWEEN '2025-02-02' AND '2025-02-08' AS in_last_week_yoy,
    day BETWEEN '2025-12-28' AND '2026-02-07' AS in_trailing,
    day BETWEEN '2024-12-29' AND '2025-02-08' AS in_trailing_yoy,
    day BETWEEN '2026-01-01' AND '2026-02-07' AS in_ytd,
    day BETWEEN '2025-01-01' AND '2025-02-07' AS in_ytd_yoy,
    day BETWEEN '2026-02-15' AND '2026-05-16' AS in_horizon,
    day BETWEEN '2025-02-16' AND '2025-05-17' AS in_horizon_yoy,
    day BETWEEN '2026-02-01' AND '2026-05-31' AS in_plan_months,
    day BETWEEN '2025-02-01' AND '2025-05-31' AS in_plan_months_yoy
FROM (SELECT *, coalesce(order_date::DATE, DATE '-infinity') AS day FROM hourly_sales)
