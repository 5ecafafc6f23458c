-- uses: merged_terminal_brands, monthly_plan
WITH links AS (
    SELECT DISTINCT listing_id, master_id, catalog_brand
    FROM listings
    JOIN products ON products.id = product_id
    JOIN merged_terminal_brands USING (partner_id)
), weights AS (
    SELECT catalog_brand, master_id, sum(quantity) AS weight
    FROM hourly_sales JOIN links USING (listing_id)
    WHERE master_id IS NOT NULL AND order_date::DATE BETWEEN '2025-11-09' AND '2026-02-07'
    GROUP BY catalog_brand, master_id
    HAVING weight > 0
), quotas AS (
    SELECT
        *,
        round(planned_units)::BIGINT AS target,
        target * weight // sum(weight) OVER brand_month AS quota,
        target * weight % sum(weight) OVER brand_month AS remainder
    FROM weights JOIN monthly_plan USING (catalog_brand)
    WHERE target > 0
    WINDOW brand_month AS (PARTITION BY catalog_brand, month_start)
), ranked AS (
    SELECT
        *,
        row_number() OVER (brand_month ORDER BY remainder DESC, master_id) AS place,
        target - sum(quota) OVER brand_month AS left_over
    FROM quotas
    WINDOW brand_month AS (PARTITION BY catalog_brand, month_start)
)
SELECT
    catalog_brand,
    month_start,
    master_id,
    if(place <= left_over, quota + 1, quota)::BIGINT AS planned_units
FROM ranked
