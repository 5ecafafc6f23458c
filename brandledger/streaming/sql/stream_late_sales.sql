SELECT
    order_date::DATE AS order_date,
    country_code,
    count(*) AS row_count,
    ifnull(sum(converted_revenue), 0) AS revenue,
    count(*) FILTER (delay >= 2) AS late_rows,
    ifnull(sum(converted_revenue) FILTER (delay >= 2), 0) AS late_revenue,
    max(delay)::INT AS max_delay_days
FROM (SELECT *, loaded_at::DATE - order_date::DATE
    AS delay FROM hourly_sales WHERE order_date IS NOT NULL)
GROUP BY ALL
