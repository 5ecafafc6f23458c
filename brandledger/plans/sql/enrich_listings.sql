SELECT
    catalog_brand_id, catalog_brand, master_id AS master_product_id, product_name,
    listing_id, listing_mp_page_id,
    'Zembrio' || CASE marketplace_id WHEN 1 THEN '' ELSE ' ' || offer.country_code END
        AS catalog_marketplace_name,
    account_id, marketplace_group AS marketplace, offer.country_code, listing_mp_primary_id,
    team.* EXCLUDE (vendor_id, country_code)
FROM listings
JOIN listing_prices offer ON l_id = listings.id
LEFT JOIN products ON products.id = product_id
LEFT JOIN (FROM brand_hierarchy WHERE is_terminal_level) brand ON catalog_brand_id = partner_id
LEFT JOIN brand_assignments team ON vendor_id = brand.id AND team.country_code = offer.country_code
WHERE listing_is_active AND account_id IS NOT NULL
