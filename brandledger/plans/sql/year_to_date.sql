-- uses: period_comparisons
SELECT
    catalog_brand,
    rev AS ytd_rev,
    units AS ytd_units,
    prior_rev AS ytd_rev_yoy,
    prior_units AS ytd_units_yoy,
    rev_growth AS ytd_rev_yoy_pct,
    units_growth AS ytd_units_yoy_pct
FROM period_comparisons
WHERE period = 'ytd'
