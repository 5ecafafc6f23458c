-- uses: daily_forecast
SELECT catalog_brand, fsum(quantity) AS fcst_13w_units_total_im
FROM daily_forecast
WHERE forecast_date <= DATE '2026-05-16'
GROUP BY catalog_brand
