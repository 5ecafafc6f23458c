-- uses: joined_order_lines
SELECT * EXCLUDE (outcome) FROM joined_order_lines
