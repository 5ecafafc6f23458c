-- uses: past_forecasts
SELECT
    week_start,
    lead_weeks,
    count(*) AS item_count,
    sum(expected) AS forecast_units,
    sum(actual)::BIGINT AS actual_units,
    sum(abs(expected - actual)) AS absolute_error,
    if(actual_units > 0, absolute_error / actual_units, NULL) AS wape
FROM (
    SELECT master_id, week_start, lead_weeks, actual, sum(weekly_units) AS expected
    FROM past_forecasts, (VALUES (1), (4), (8)) leads(lead_weeks)
    WHERE week_start - 7 * lead_weeks BETWEEN effective_start_date AND in_force_through
    GROUP BY ALL
)
GROUP BY week_start, lead_weeks
