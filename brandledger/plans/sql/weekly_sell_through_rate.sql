-- uses: owned_stock_by_day, item_sale_rows
WITH closing AS (
    SELECT
        master_id, region_code,
        date_trunc('week', snapshot_date + 1)::DATE - 1 AS week_start,
        last(stock ORDER BY snapshot_date) AS closing_units
    FROM owned_stock_by_day
    WHERE snapshot_date BETWEEN '2025-12-28' AND '2026-02-07'
    GROUP BY ALL
)
SELECT
    closing.master_id, region_code, week_start,
    ifnull(sum(quantity), 0)::BIGINT AS sold_units,
    closing_units,
    if(sold_units + closing_units > 0, sold_units / (sold_units + closing_units), NULL)
        AS sell_through
FROM closing
LEFT JOIN item_sale_rows sale
    ON sale.master_id = closing.master_id AND country_code = region_code
    AND order_date BETWEEN week_start AND week_start + 6
GROUP BY closing.master_id, region_code, week_start, closing_units
