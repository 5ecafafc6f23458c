-- uses: brand_scorecard
SELECT
    catalog_brand,
    last_completed_week_start,
    last_week_rev,
    last_week_rev_yoy_pct,
    ytd_rev,
    ytd_rev_yoy_pct,
    wos_weeks_im
FROM brand_scorecard
