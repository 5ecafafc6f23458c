-- uses: owned_stock_by_day, item_sale_rows
SELECT
    *,
    greatest(stocked_units * out_days - out_units * stocked_days, 0) / stocked_days AS lost_units
FROM (
    SELECT
        shelf.master_id,
        count(DISTINCT snapshot_date) FILTER (stock > 0) AS stocked_days,
        count(DISTINCT snapshot_date) FILTER (stock <= 0) AS out_days,
        ifnull(sum(quantity) FILTER (stock > 0), 0)::BIGINT AS stocked_units,
        ifnull(sum(quantity) FILTER (stock <= 0), 0)::BIGINT AS out_units
    FROM owned_stock_by_day shelf
    LEFT JOIN item_sale_rows sale
        ON sale.master_id = shelf.master_id AND order_date = snapshot_date
            AND country_code = region_code
    WHERE region_code = 'US' AND snapshot_date <= DATE '2026-02-10'
    GROUP BY ALL
)
WHERE stocked_days > 0 AND out_days > 0
