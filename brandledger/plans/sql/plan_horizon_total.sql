-- uses: allocate_plan_to_days
SELECT catalog_brand, fsum(daily_forecast_units) AS fcst_13w_units_total_ae
FROM allocate_plan_to_days
GROUP BY ALL
