-- uses: forecast_keys, resolve_current_forecast, merged_terminal_brands
SELECT master_id, marketplace_id, forecast_date, catalog_brand, weekly_units / 7 AS quantity
FROM (
    SELECT
        master_id,
        marketplace_id,
        forecast_date,
        date_trunc('week', forecast_date)::DATE AS week_start
    FROM (SELECT *, week_start + unnest(range(7))::INT AS forecast_date FROM forecast_keys)
)
JOIN resolve_current_forecast USING (master_id, marketplace_id, week_start)
LEFT JOIN products USING (master_id)
LEFT JOIN merged_terminal_brands USING (partner_id)
