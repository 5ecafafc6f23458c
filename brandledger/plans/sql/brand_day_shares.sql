-- uses: all_day_shares
SELECT catalog_brand, month(sales_month)::INT AS month_no, day_of_month, share_brand
FROM all_day_shares
WHERE sales_month BETWEEN '2025-02-01' AND '2025-05-01'
