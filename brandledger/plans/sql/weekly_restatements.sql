-- uses: listing_brand_map
SELECT
    week_start,
    catalog_brand,
    ifnull(sum(converted_revenue) FILTER (in_time), 0) AS reported_rev,
    ifnull(sum(quantity) FILTER (in_time), 0)::BIGINT AS reported_units,
    ifnull(sum(converted_revenue), 0) AS current_rev,
    ifnull(sum(quantity), 0)::BIGINT AS current_units,
    current_rev / nullif(reported_rev, 0) - 1 AS rev_change_pct
FROM (
    SELECT
        *,
        date_trunc('week', order_date::DATE + 1)::DATE - 1 AS week_start,
        loaded_at IS NULL OR loaded_at < week_start + INTERVAL 11 DAY AS in_time
    FROM hourly_sales LEFT JOIN listing_brand_map USING (listing_id)
    WHERE country_code IN ('US', 'CA', 'MX', 'BR') AND order_date < '2026-02-08'
)
GROUP BY week_start, catalog_brand
HAVING (reported_rev, reported_units) <> (current_rev, current_units)
