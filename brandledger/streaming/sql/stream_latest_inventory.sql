-- uses: stock_rows
SELECT
    master_id, region_code, snapshot_date,
    ifnull(sum(quantity) FILTER (is_owned), 0)::BIGINT AS owned_units,
    ifnull(sum(inventory_value_usd) FILTER (is_owned), 0) AS owned_value_usd
FROM stock_rows
WHERE master_id IS NOT NULL AND region_code IS NOT NULL AND snapshot_date <= DATE '2026-02-11'
GROUP BY master_id, region_code, snapshot_date
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY master_id, region_code)
