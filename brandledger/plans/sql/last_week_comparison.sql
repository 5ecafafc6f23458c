-- uses: period_comparisons
SELECT
    catalog_brand,
    rev AS last_week_rev,
    units AS last_week_units,
    prior_rev AS last_week_rev_yoy,
    prior_units AS last_week_units_yoy,
    nullif(rev_growth, 0) AS last_week_rev_yoy_pct,
    nullif(units_growth, 0) AS last_week_units_yoy_pct
FROM period_comparisons
WHERE period = 'last_week'
