WITH loads AS (
    SELECT
        region_code,
        snapshot_date,
        count(*) AS row_count,
        count(DISTINCT master_id) AS item_count
    FROM daily_inventories
    WHERE master_id IS NOT NULL AND region_code IS NOT NULL AND snapshot_date IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT DISTINCT region_code, day::DATE AS snapshot_date
    FROM loads, generate_series(DATE '2025-12-18', DATE '2026-02-11', INTERVAL 1 DAY) days(day)
)
SELECT
    grid.*,
    ifnull(loads.row_count, 0) AS row_count,
    ifnull(loads.item_count, 0) AS item_count,
    earlier.item_count AS previous_item_count
FROM grid
LEFT JOIN loads USING (region_code, snapshot_date)
ASOF LEFT JOIN loads earlier ON earlier.region_code = grid.region_code
    AND grid.snapshot_date > earlier.snapshot_date
