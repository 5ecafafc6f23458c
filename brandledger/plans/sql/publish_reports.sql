-- uses: sell_through_since, sell_through_trailing, daily_cancellations, order_items_on_day
-- uses: brand_scorecard, brand_scorecard_by_week
SELECT report, DATE '2026-02-11' AS as_of, row_count
FROM (
    SELECT 'sell_through_since' AS report, count(*) AS row_count FROM sell_through_since
    UNION ALL SELECT 'sell_through_trailing', count(*) FROM sell_through_trailing
    UNION ALL SELECT 'daily_cancellations', count(*) FROM daily_cancellations
    UNION ALL SELECT 'order_items_on_day', count(*) FROM order_items_on_day
    UNION ALL SELECT 'brand_scorecard', count(*) FROM brand_scorecard
    UNION ALL SELECT 'brand_scorecard_by_week', count(*) FROM brand_scorecard_by_week
)
