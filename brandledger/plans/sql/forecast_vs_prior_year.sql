-- uses: brand_scorecard_numeric
SELECT catalog_brand, COLUMNS('^fcst_') FROM brand_scorecard_numeric WHERE NOT is_total
