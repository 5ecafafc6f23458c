-- uses: stock_rows
SELECT master_id, region_code, snapshot_date, ifnull(sum(quantity), 0)::BIGINT AS stock
FROM stock_rows
WHERE is_owned AND is_reported AND master_id IS NOT NULL
GROUP BY ALL
