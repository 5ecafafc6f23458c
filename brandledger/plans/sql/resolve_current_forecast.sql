-- uses: forecast_versions, restrict_marketplaces
SELECT
    master_id,
    marketplace_id,
    marketplace_name,
    week_start,
    base_units,
    promo_units,
    seasonal_units,
    weekly_units
FROM forecast_versions
WHERE effective_end_date IS NULL
    AND marketplace_name IN (SELECT marketplace_name FROM restrict_marketplaces)
