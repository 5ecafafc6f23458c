WITH RECURSIVE walks(member, id, path) AS (
    SELECT DISTINCT id, id, [id] FROM brand_hierarchy WHERE id IS NOT NULL
    UNION
    SELECT member, parent_id, list_append(path, parent_id)
    FROM walks JOIN brand_hierarchy USING (id)
    WHERE parent_id IN (SELECT id FROM brand_hierarchy) AND NOT list_contains(path, parent_id)
), families AS (
    SELECT id, member, min(len(path)) - 1 AS steps FROM walks GROUP BY ALL
), family_sales AS (
    SELECT id, sum(converted_revenue) AS revenue, sum(quantity) AS units
    FROM hourly_sales
    JOIN (
        SELECT DISTINCT families.id, listing_id
        FROM families
        JOIN brand_hierarchy terminal ON terminal.id = member AND is_terminal_level
        JOIN products ON partner_id = catalog_brand_id
        JOIN listings ON product_id = products.id
    ) USING (listing_id)
    WHERE order_date::DATE BETWEEN '2026-01-01' AND '2026-02-07'
    GROUP BY id
)
SELECT
    id,
    count(*) AS family_size,
    max(steps)::INT AS depth,
    ifnull(revenue, 0) AS ytd_rev,
    ifnull(units, 0)::BIGINT AS ytd_units
FROM families LEFT JOIN family_sales USING (id)
GROUP BY id, revenue, units
