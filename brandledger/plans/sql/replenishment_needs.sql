-- uses: resolve_current_forecast, stock_rows, past_forecasts
WITH stock AS (
    SELECT
        master_id, region_code,
        sum(quantity) FILTER (is_owned) AS owned,
        sum(quantity) FILTER (
            lower(stock_condition) LIKE 'on_order%' AND NOT ifnull(is_virtual, false)
            AND NOT regexp_matches(subsidiary_entity, 'no.*ownership', 'is')
        ) AS inbound
    FROM (
        FROM stock_rows WHERE snapshot_date <= '2026-02-11'
        QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY region_code)
    )
    GROUP BY ALL
), demand AS (
    SELECT
        master_id,
        if(marketplace_name GLOB '*-[A-Z][A-Z]', right(marketplace_name, 2), 'US') AS region_code,
        sum(weekly_units) AS forecast_units
    FROM resolve_current_forecast
    WHERE master_id IS NOT NULL AND week_start BETWEEN '2026-02-15' AND '2026-05-16'
    GROUP BY ALL
    HAVING forecast_units > 0
), errors AS (
    SELECT master_id, avg(miss * miss) AS variance
    FROM (
        SELECT master_id, (sum(weekly_units) - actual)::DOUBLE AS miss
        FROM past_forecasts WHERE effective_end_date IS NULL GROUP BY master_id, week_start, actual
    )
    GROUP BY master_id
)
SELECT
    master_id, region_code,
    ifnull(owned, 0)::BIGINT AS owned_units,
    ifnull(inbound, 0)::BIGINT AS inbound_units,
    forecast_units,
    -- The standard normal distribution's 95% quantile.
    1.6448536269514722 * sqrt(13 * ifnull(variance, 0) * share) AS safety_units,
    ceil(forecast_units - owned_units - inbound_units + safety_units)::BIGINT AS order_units
FROM (SELECT *, forecast_units / sum(forecast_units) OVER (PARTITION BY master_id) AS share FROM demand)
LEFT JOIN stock USING (master_id, region_code) LEFT JOIN errors USING (master_id)
WHERE order_units > 0
