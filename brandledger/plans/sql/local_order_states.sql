SELECT
    * RENAME (id AS order_id),
    (purchase_date AT TIME ZONE 'UTC' AT TIME ZONE 'America/Los_Angeles')::DATE AS order_date_pst,
    coalesce(lower(trim(status, ' ')) IN ('canceled', 'cancelled'), false) AS is_canceled
FROM order_headers
