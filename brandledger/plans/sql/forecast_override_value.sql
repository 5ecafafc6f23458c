-- uses: past_forecasts
SELECT
    week_start,
    count(*) AS item_count,
    sum(model_miss) AS model_error,
    sum(final_miss) AS final_error,
    count(*) FILTER (final_miss < model_miss) AS improved,
    count(*) FILTER (final_miss > model_miss) AS worsened
FROM (
    SELECT
        week_start,
        abs(sum(weekly_units) - actual) AS final_miss,
        abs(sum(ifnull(base_rate, 0) + ifnull(promo_increase, 0)
            + ifnull(seasonal_increase, 0)) - actual) AS model_miss
    FROM past_forecasts
    WHERE effective_end_date IS NULL
    GROUP BY master_id, week_start, actual
    HAVING count(base_rate_overwrite) + count(promo_increase_overwrite)
        + count(seasonal_increase_overwrite) > 0
)
GROUP BY week_start
