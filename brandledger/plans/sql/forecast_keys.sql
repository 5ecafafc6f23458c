SELECT DISTINCT master_id, marketplace_id, week_start
FROM demand_forecasts
WHERE master_id IS NOT NULL AND marketplace_id IS NOT NULL
    AND week_start BETWEEN '2026-02-15' AND '2026-05-16'
