-- uses: forecast_versions, item_sale_rows
SELECT forecast_versions.*, coalesce(sold, 0) AS actual
FROM forecast_versions
LEFT JOIN (
    SELECT
        master_id,
        date_trunc('week', order_date)::DATE AS week_start,
        sum(quantity)::BIGINT AS sold
    FROM item_sale_rows GROUP BY ALL
) USING (master_id, week_start)
WHERE master_id IS NOT NULL AND isodow(week_start) = 1
    AND week_start BETWEEN '2025-11-17' AND '2026-02-02'
