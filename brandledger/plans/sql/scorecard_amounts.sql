-- uses: brand_universe, normalize_plan, period_comparisons, last_week_comparison, year_to_date
-- uses: pivot_recent_weeks, prior_year_horizon, forecast_horizon_total, plan_day_shares
-- uses: inventory_by_brand
WITH scenarios(scenario) AS (
    VALUES ('operating'), ('estimate')
), brands AS (
    SELECT scenario, catalog_brand
    FROM brand_universe, scenarios
    WHERE in_sales OR in_forecast OR in_inventory
    UNION
    SELECT scenario, catalog_brand FROM normalize_plan
), joined AS (
    SELECT * RENAME (fcst_13w_units_total_im AS forecast_units)
    FROM brands
    NATURAL LEFT JOIN (
        SELECT catalog_brand, DATE '2026-02-01', rev, units, prior_rev, prior_units
        FROM period_comparisons WHERE period = 'trailing'
    ) recent(catalog_brand, week, trailing_rev, trailing_units, trailing_rev_yoy,
        trailing_units_yoy)
    NATURAL LEFT JOIN pivot_recent_weeks
    NATURAL LEFT JOIN (SELECT * NOT LIKE '%pct' FROM last_week_comparison)
    NATURAL LEFT JOIN (SELECT * NOT LIKE '%pct' FROM year_to_date)
    NATURAL LEFT JOIN prior_year_horizon
    NATURAL LEFT JOIN forecast_horizon_total
    NATURAL LEFT JOIN (
        SELECT scenario, catalog_brand, fsum(planned_units * share) AS plan_units
        FROM plan_day_shares WHERE plan_date BETWEEN '2026-02-15' AND '2026-05-16' GROUP BY ALL
    )
    NATURAL LEFT JOIN inventory_by_brand
), brand_rows AS (
    SELECT
        scenario, false AS is_total, catalog_brand, week, units_13w_yoy_actuals IS NULL AS is_new,
        coalesce(COLUMNS('rev|units|value'), 0)
    FROM joined
)
SELECT * EXCLUDE (is_new)
    REPLACE (if(is_new, NULL, units_13w_yoy_actuals) AS units_13w_yoy_actuals)
    RENAME (week AS last_completed_week_start)
FROM (
    FROM brand_rows
    UNION ALL
    SELECT
        scenario,
        true,
        'All Brands',
        max(week),
        false,
        cast_to_type(sum(COLUMNS('rev|units|value')), max(COLUMNS('rev|units|value')))
    FROM scenarios LEFT JOIN brand_rows USING (scenario)
    GROUP BY scenario
)
