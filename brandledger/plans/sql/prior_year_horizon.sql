-- uses: attribute_sales
SELECT catalog_brand, sum(quantity)::BIGINT AS units_13w_yoy_actuals
FROM attribute_sales
WHERE order_date BETWEEN DATE '2025-02-16' AND DATE '2025-05-17'
GROUP BY catalog_brand
