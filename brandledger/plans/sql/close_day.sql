-- uses: sell_through_trailing, daily_cancellations
SELECT
    DATE '2026-02-11' AS as_of, 'sell_through_trailing' AS report, order_date AS report_day,
    catalog_brand AS brand, NULL AS status, quantity_sold AS units, converted_revenue AS revenue
FROM sell_through_trailing
UNION ALL
SELECT
    DATE '2026-02-11', 'daily_cancellations', order_date_pst,
    partner_brand, status, tot_quantity, total_gross_revenue
FROM daily_cancellations
