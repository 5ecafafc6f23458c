-- uses: monthly_plan
SELECT
    monthly_plan.*,
    moment::DATE AS plan_date,
    day(moment)::INT AS day_of_month,
    day(last_day(moment))::INT AS days_in_month,
    date_trunc('week', plan_date + 1)::DATE - 1 AS week_start
FROM monthly_plan
JOIN generate_series(DATE '2026-02-15', DATE '2026-05-16', INTERVAL 1 DAY) days(moment)
    ON date_trunc('month', moment) = month_start
