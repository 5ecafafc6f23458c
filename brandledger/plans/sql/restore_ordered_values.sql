SELECT
    order_id,
    seller_listing_id,
    if(quantity <> 0, quantity, ifnull(initial_quantity, 0)) AS ordered_quantity,
    ifnull(item_price, initial_item_price) AS ordered_price,
    ifnull(item_promotion_discount, 0) AS promo_discount
FROM order_items
