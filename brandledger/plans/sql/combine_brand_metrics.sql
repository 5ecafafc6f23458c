-- uses: append_total_row
SELECT * EXCLUDE (is_total) FROM append_total_row WHERE NOT is_total
