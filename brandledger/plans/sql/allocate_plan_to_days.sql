-- uses: plan_day_shares
SELECT catalog_brand, plan_date, basis, planned_units * share AS daily_forecast_units
FROM plan_day_shares
WHERE scenario = 'operating' AND plan_date BETWEEN '2026-02-15' AND '2026-05-16'
