SELECT
    CASE
        WHEN order_date IS NULL THEN 'no_date'
        WHEN listing_id IS NULL OR listing_id SIMILAR TO ' *' THEN 'no_listing'
        WHEN country_code IS NULL OR country_code NOT SIMILAR TO '[A-Z][A-Z]' THEN 'bad_country'
        WHEN quantity IS NULL OR converted_revenue IS NULL THEN 'no_amount'
        ELSE 'loaded'
    END AS outcome,
    date_trunc('month', order_date)::DATE AS month_start,
    count(*) AS row_count,
    ifnull(sum(converted_revenue), 0) AS revenue,
    ifnull(sum(quantity), 0)::BIGINT AS units
FROM hourly_sales
GROUP BY ALL
