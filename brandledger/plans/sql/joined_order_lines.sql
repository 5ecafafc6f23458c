-- uses: local_order_states, restore_ordered_values
SELECT
    header.order_id, order_date_pst, channel, status, seller_listing_id, vendor_name,
    ifnull(partner_name, vendor_name) AS partner_brand,
    ifnull(ordered_quantity, 0) AS ordered_quantity,
    ordered_price,
    ifnull(promo_discount, 0) AS promo_discount,
    CASE
        WHEN order_date_pst IS NULL THEN 'no_date'
        WHEN order_date_pst < DATE '2025-11-01' THEN 'before_start'
        WHEN channel IS NULL OR channel <> 'Zembrio-US' THEN 'other_channel'
        WHEN line.order_id IS NULL THEN 'no_lines'
        WHEN vendor_name IS NULL THEN 'no_vendor'
        WHEN vendor_name IN ('Brindlequay', 'TORVAXEN') THEN 'excluded_vendor'
        WHEN partner_name IN ('Brindlequay', 'TORVAXEN') THEN 'excluded_partner'
        ELSE 'kept'
    END AS outcome
FROM local_order_states header
LEFT JOIN restore_ordered_values line ON line.order_id = header.order_id
LEFT JOIN seller_listings ON seller_listings.id = seller_listing_id
LEFT JOIN listings ON listing_id = catalog_listing_id
LEFT JOIN products ON products.id = product_id
