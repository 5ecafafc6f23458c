-- uses: merged_terminal_brands
SELECT listing_id, catalog_brand
FROM listings
LEFT JOIN listing_prices ON l_id = listings.id
LEFT JOIN products ON products.id = product_id
LEFT JOIN merged_terminal_brands USING (partner_id)
