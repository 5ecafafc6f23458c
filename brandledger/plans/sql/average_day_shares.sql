-- uses: brand_day_shares
SELECT
    month_no,
    day_of_month,
    count(share_brand) AS brand_count,
    fsum(share_brand) / brand_count AS share_all_brands
FROM brand_day_shares
GROUP BY month_no, day_of_month
HAVING brand_count > 0
