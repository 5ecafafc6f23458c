-- uses: owned_stock_by_day
SELECT
    master_id, region_code,
    min(snapshot_date) AS first_day,
    max(snapshot_date) AS last_day,
    count(*) AS out_days,
    last(next_day ORDER BY snapshot_date) AS restocked_on
FROM (
    SELECT
        *,
        sum((stock > 0)::INT) OVER in_order AS stocked_days_before,
        lead(snapshot_date) OVER in_order AS next_day
    FROM owned_stock_by_day
    WINDOW in_order AS (PARTITION BY master_id, region_code ORDER BY snapshot_date)
)
WHERE stock <= 0
GROUP BY master_id, region_code, stocked_days_before
