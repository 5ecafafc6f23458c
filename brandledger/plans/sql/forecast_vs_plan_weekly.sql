-- uses: daily_forecast, allocate_plan_to_days
SELECT
    catalog_brand,
    date_trunc('week', day + 1)::DATE - 1 AS week_start,
    ifnull(fsum(quantity), 0) AS forecast_units,
    ifnull(fsum(daily_forecast_units), 0) AS plan_units,
    if(abs(plan_units) > 1e-6, forecast_units / plan_units, NULL) AS forecast_to_plan
FROM (
    SELECT * RENAME (forecast_date AS day) FROM daily_forecast
    UNION ALL BY NAME
    SELECT * RENAME (plan_date AS day) FROM allocate_plan_to_days
)
WHERE catalog_brand IS NOT NULL AND day BETWEEN '2026-02-15' AND '2026-05-16'
GROUP BY catalog_brand, week_start
