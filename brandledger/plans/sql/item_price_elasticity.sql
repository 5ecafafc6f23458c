-- uses: item_sale_rows
SELECT
    master_id,
    count(*) AS week_count,
    covar_pop(ln(units), ln(cents)) / var_pop(ln(cents)) AS elasticity
FROM (
    SELECT
        master_id,
        sum(quantity) AS units,
        ((sum(converted_revenue) * 1000)::HUGEINT // units + 5) // 10 AS cents
    FROM item_sale_rows
    WHERE country_code = 'US' AND order_date IS NOT NULL AND quantity > 0 AND converted_revenue > 0
    GROUP BY master_id, date_trunc('week', order_date)
)
WHERE cents > 0
GROUP BY master_id
HAVING count(*) >= 10 AND count(DISTINCT cents) >= 2
