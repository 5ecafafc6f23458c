-- uses: listing_brand_map
SELECT *, revenue * (match_count - 1) AS excess_revenue, units * (match_count - 1) AS excess_units
FROM (SELECT listing_id, count(*) AS match_count FROM listing_brand_map GROUP BY ALL)
JOIN (
    SELECT
        listing_id,
        count(*) AS sale_rows,
        ifnull(sum(converted_revenue), 0) AS revenue,
        ifnull(sum(quantity), 0)::BIGINT AS units
    FROM hourly_sales WHERE country_code IN ('US', 'CA', 'MX', 'BR') GROUP BY ALL
) USING (listing_id)
WHERE match_count > 1
