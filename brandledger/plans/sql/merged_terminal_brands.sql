-- uses: canonicalize_brands
SELECT node.id, node.catalog_brand_id AS partner_id, spelling.catalog_brand
FROM brand_hierarchy node
LEFT JOIN canonicalize_brands spelling
    ON spelling.origin = 'catalog' AND spelling.raw_brand = node.catalog_brand
WHERE node.is_terminal_level
