-- uses: brand_scorecard_numeric
SELECT catalog_brand, COLUMNS('^inventory_|^wos_') FROM brand_scorecard_numeric WHERE NOT is_total
