-- uses: weekly_actuals, daily_forecast, normalize_plan, owned_inventory
SELECT
    catalog_brand,
    'sales' IN sources AS in_sales,
    'forecast' IN sources AS in_forecast,
    'plan' IN sources AS in_plan,
    'inventory' IN sources AS in_inventory
FROM (
    SELECT catalog_brand, list(DISTINCT source) AS sources
    FROM (
        SELECT catalog_brand, 'sales' AS source FROM weekly_actuals
        UNION ALL SELECT catalog_brand, 'forecast' FROM daily_forecast
        UNION ALL SELECT catalog_brand, 'plan' FROM normalize_plan WHERE scenario = 'operating'
        UNION ALL SELECT catalog_brand, 'inventory' FROM owned_inventory
    )
    GROUP BY catalog_brand
)
