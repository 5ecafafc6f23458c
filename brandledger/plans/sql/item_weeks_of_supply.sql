-- uses: stock_rows, resolve_current_forecast
SELECT
    master_id,
    ifnull(stock, 0)::BIGINT AS inventory_units,
    ifnull(demand, 0) AS forecast_units,
    13 * inventory_units / nullif(forecast_units, 0) AS wos_weeks
FROM (SELECT master_id, sum(quantity) AS stock FROM stock_rows WHERE is_latest
    AND is_owned GROUP BY ALL)
FULL JOIN (
    SELECT master_id, sum(weekly_units) AS demand
    FROM resolve_current_forecast
    WHERE week_start BETWEEN '2026-02-15' AND '2026-05-16'
    GROUP BY ALL
) USING (master_id)
WHERE master_id IS NOT NULL
