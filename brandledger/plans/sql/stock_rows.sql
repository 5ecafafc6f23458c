SELECT
    *,
    NOT (
        regexp_matches(subsidiary_entity, 'no.*ownership', 'is')
        OR regexp_matches(stock_condition, 'on.*order', 'is')
        OR ifnull(is_virtual, false)
    ) AS is_owned,
    region_code IN ('US', 'CA') AND snapshot_date <= DATE '2026-02-11' AS is_reported,
    is_reported AND snapshot_date = max(snapshot_date) FILTER (is_reported) OVER () AS is_latest
FROM daily_inventories
