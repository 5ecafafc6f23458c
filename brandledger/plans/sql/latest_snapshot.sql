-- uses: stock_rows
SELECT * EXCLUDE (is_owned, is_reported, is_latest) FROM stock_rows WHERE is_latest
