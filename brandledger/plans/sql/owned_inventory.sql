-- uses: stock_rows, merged_terminal_brands
SELECT snapshot_date, master_id, region_code, catalog_brand, quantity, inventory_value_usd
FROM stock_rows JOIN products USING (master_id) JOIN merged_terminal_brands USING (partner_id)
WHERE is_latest AND is_owned
