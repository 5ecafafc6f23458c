-- uses: forecast_versions
SELECT
    master_id, marketplace_id, week_start,
    effective_start_date AS valid_from,
    lead(effective_start_date) OVER (
        PARTITION BY master_id, marketplace_id, week_start ORDER BY effective_start_date
    ) AS valid_to,
    max(weekly_units) AS weekly_units
FROM forecast_versions
WHERE COLUMNS(['master_id', 'marketplace_id', 'week_start', 'effective_start_date']) IS NOT NULL
GROUP BY master_id, marketplace_id, week_start, effective_start_date
