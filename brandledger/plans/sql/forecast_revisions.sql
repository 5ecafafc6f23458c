-- uses: forecast_keys, forecast_versions
SELECT
    master_id, marketplace_id, week_start,
    sum(weekly_units) FILTER (DATE '2026-01-14' BETWEEN effective_start_date AND in_force_through)
        AS old_units,
    sum(weekly_units) FILTER (DATE '2026-02-11' BETWEEN effective_start_date AND in_force_through)
        AS new_units,
    CASE
        WHEN new_units > old_units THEN 'raised'
        WHEN new_units < old_units THEN 'lowered'
        WHEN old_units IS NULL THEN 'added'
        ELSE 'withdrawn'
    END AS revision
FROM forecast_keys JOIN forecast_versions USING (master_id, marketplace_id, week_start)
GROUP BY master_id, marketplace_id, week_start
HAVING old_units IS DISTINCT FROM new_units
