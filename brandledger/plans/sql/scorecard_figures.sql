-- uses: scorecard_amounts
SELECT
    scenario, is_total, catalog_brand, last_completed_week_start,
    COLUMNS('_wk_'),
    trailing_rev / 6 AS last_6w_rev_run_rate,
    trailing_units / 6 AS last_6w_units_run_rate,
    trailing_rev_yoy / 6 AS last_6w_rev_run_rate_yoy,
    trailing_units_yoy / 6 AS last_6w_units_run_rate_yoy,
    nullif(trailing_rev / nullif(trailing_rev_yoy, 0), hidden_ratio) - 1
        AS last_6w_rev_run_rate_yoy_pct,
    nullif(trailing_units / nullif(trailing_units_yoy, 0), hidden_ratio) - 1
        AS last_6w_units_run_rate_yoy_pct,
    COLUMNS('^last_week_'),
    nullif(last_week_rev / nullif(last_week_rev_yoy, 0), hidden_ratio) - 1 AS last_week_rev_yoy_pct,
    nullif(last_week_units / nullif(last_week_units_yoy, 0), hidden_ratio) - 1
        AS last_week_units_yoy_pct,
    COLUMNS('^ytd_'),
    ytd_rev / nullif(ytd_rev_yoy, 0) - 1 AS ytd_rev_yoy_pct,
    ytd_units / nullif(ytd_units_yoy, 0) - 1 AS ytd_units_yoy_pct,
    forecast_units AS fcst_13w_units_total_im,
    forecast_units / 13 AS fcst_13w_units_run_rate_im,
    sold_then / 13 AS fcst_13w_units_run_rate_yoy_im,
    forecast_units / nullif(sold_then, 0) - 1 AS fcst_13w_units_run_rate_yoy_pct_im,
    plan_units AS fcst_13w_units_total_ae,
    plan_units / 13 AS fcst_13w_units_run_rate_ae,
    sold_then / 13 AS fcst_13w_units_run_rate_yoy_ae,
    plan_units / nullif(sold_then, 0) - 1 AS fcst_13w_units_run_rate_yoy_pct_ae,
    COLUMNS('^inventory_'),
    13 * inventory_units / nullif(forecast_units, 0) AS wos_weeks_im,
    13 * inventory_units / nullif(plan_units, 0) AS wos_weeks_ae
FROM (
    SELECT *, units_13w_yoy_actuals AS sold_then, if(is_total, NULL, 1) AS hidden_ratio
    FROM scorecard_amounts
)
