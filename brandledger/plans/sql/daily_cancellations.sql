-- uses: scope_order_lines
SELECT
    order_date_pst, partner_brand, status,
    sum(ordered_quantity)::BIGINT AS tot_quantity,
    sum(ordered_price) AS tot_item_price,
    sum(promo_discount) AS tot_promo_discount,
    sum(ordered_price) + sum(promo_discount) AS total_gross_revenue
FROM scope_order_lines
GROUP BY ALL
