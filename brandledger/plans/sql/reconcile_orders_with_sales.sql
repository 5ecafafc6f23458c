-- uses: current_order_states, restore_ordered_values
WITH ordered AS (
    SELECT
        catalog_listing_id AS listing_id,
        purchase_date::DATE AS order_date,
        sum(ordered_quantity) AS units
    FROM current_order_states
    JOIN restore_ordered_values USING (order_id)
    JOIN (SELECT DISTINCT id, catalog_listing_id FROM seller_listings) seller
        ON seller.id = seller_listing_id
    WHERE NOT is_canceled AND catalog_listing_id IS NOT NULL
    GROUP BY ALL
), sold AS (
    SELECT listing_id, order_date::DATE AS order_date, sum(quantity) AS units
    FROM hourly_sales
    WHERE quantity > 0 AND listing_id IN (SELECT catalog_listing_id FROM seller_listings)
    GROUP BY ALL
)
SELECT
    listing_id,
    order_date,
    coalesce(ordered.units, 0)::BIGINT AS ordered_units,
    coalesce(sold.units, 0)::BIGINT AS sold_units,
    sold_units - ordered_units AS units_gap
FROM ordered FULL JOIN sold USING (listing_id, order_date)
WHERE order_date >= DATE '2025-11-01' AND units_gap <> 0
