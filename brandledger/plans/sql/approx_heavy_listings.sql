SELECT
    country_code,
    listing_id,
    count(*) AS estimated_rows,
    (sum(count(*)) OVER (PARTITION BY country_code))::BIGINT AS country_rows
FROM hourly_sales
WHERE quantity > 0 AND listing_id IS NOT NULL AND country_code IS NOT NULL
GROUP BY country_code, listing_id
QUALIFY estimated_rows >= 0.001 * country_rows
