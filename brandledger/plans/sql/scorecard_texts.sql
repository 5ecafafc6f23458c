-- uses: scorecard_figures
WITH with_flat_growth AS (
    SELECT * REPLACE (
        last_6w_rev_run_rate / nullif(last_6w_rev_run_rate_yoy, 0) - 1
            AS last_6w_rev_run_rate_yoy_pct,
        last_6w_units_run_rate / nullif(last_6w_units_run_rate_yoy, 0) - 1
            AS last_6w_units_run_rate_yoy_pct,
        last_week_rev / nullif(last_week_rev_yoy, 0) - 1 AS last_week_rev_yoy_pct,
        last_week_units / nullif(last_week_units_yoy, 0) - 1 AS last_week_units_yoy_pct
    )
    FROM scorecard_figures
)
-- The first branch has no rows; it only sets the order of the columns.
SELECT scenario, catalog_brand, last_completed_week_start, COLUMNS('rev|units|value|wos')::VARCHAR
FROM scorecard_figures WHERE false
UNION ALL BY NAME
SELECT
    scenario, catalog_brand, last_completed_week_start,
    format('{:,}', round(COLUMNS(lambda name: name SIMILAR TO '.*(rev|units|value|wos).*'
        AND name NOT LIKE '%pct%')::DECIMAL(38, 6))::BIGINT),
    format('{:,}%', round((100 * COLUMNS('pct'))::DECIMAL(38, 6))::BIGINT)
FROM with_flat_growth
