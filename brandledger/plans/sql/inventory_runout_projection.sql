-- uses: item_weeks_of_supply, resolve_current_forecast
SELECT
    *,
    ifnull(week_start = min(week_start) FILTER (closing_units < 0) OVER (PARTITION BY master_id),
        false) AS is_runout
FROM (
    SELECT
        master_id,
        week_start,
        sum(weekly_units) AS forecast_units,
        inventory_units - sum(sum(weekly_units)) OVER (PARTITION BY master_id ORDER BY week_start)
            AS closing_units
    FROM resolve_current_forecast JOIN item_weeks_of_supply USING (master_id)
    WHERE week_start BETWEEN '2026-02-15' AND '2026-05-16'
    GROUP BY master_id, week_start, inventory_units
)
