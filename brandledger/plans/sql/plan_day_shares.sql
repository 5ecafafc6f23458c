-- uses: plan_months, all_day_shares
WITH plan_days AS (
    SELECT
        *,
        (month_start - INTERVAL 1 YEAR)::DATE AS sales_month,
        unnest(range(day(last_day(month_start))))::INT + 1 AS day_of_month
    FROM plan_months
), means AS (
    SELECT sales_month, day_of_month, favg(share_brand) AS mean FROM all_day_shares GROUP BY ALL
)
SELECT
    scenario, catalog_brand, month_start, planned_units,
    month_start + (day_of_month - 1) AS plan_date,
    if(share_brand IS NOT NULL, 'brand', if(mean IS NOT NULL, 'average', 'uniform')) AS basis,
    CASE basis WHEN 'brand' THEN share_brand WHEN 'average' THEN mean
        ELSE 1 / day(last_day(month_start)) END AS share
FROM plan_days
LEFT JOIN all_day_shares USING (catalog_brand, sales_month, day_of_month)
LEFT JOIN means USING (sales_month, day_of_month)
