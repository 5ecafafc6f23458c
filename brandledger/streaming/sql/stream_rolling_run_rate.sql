-- uses: weekly_actuals
SELECT
    catalog_brand,
    week_start_date - 7 * weeks_before::INT AS window_start,
    ifnull(sum(revenue), 0) / 6 AS rev_run_rate,
    ifnull(sum(units), 0) / 6 AS units_run_rate
FROM weekly_actuals, range(6) offsets(weeks_before)
WHERE week_start_date IS NOT NULL
GROUP BY ALL
