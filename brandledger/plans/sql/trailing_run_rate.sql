-- uses: period_comparisons
SELECT
    catalog_brand,
    rev / 6 AS last_6w_rev_run_rate,
    units / 6 AS last_6w_units_run_rate,
    prior_rev / 6 AS last_6w_rev_run_rate_yoy,
    prior_units / 6 AS last_6w_units_run_rate_yoy,
    nullif(rev_growth, 0) AS last_6w_rev_run_rate_yoy_pct,
    nullif(units_growth, 0) AS last_6w_units_run_rate_yoy_pct
FROM period_comparisons
WHERE period = 'trailing'
