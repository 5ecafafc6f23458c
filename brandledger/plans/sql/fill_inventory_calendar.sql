WITH observations AS (
    SELECT
        master_id,
        region_code,
        snapshot_date AS observed_on,
        ifnull(sum(quantity), 0)::BIGINT AS units
    FROM daily_inventories
    WHERE master_id IS NOT NULL AND region_code IS NOT NULL AND snapshot_date IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT master_id, region_code, day::DATE AS stock_date
    FROM (SELECT DISTINCT master_id, region_code FROM observations),
        generate_series(DATE '2025-12-18', DATE '2026-02-11', INTERVAL 1 DAY) days(day)
)
SELECT grid.*, observed_on, units, (stock_date - observed_on)::INT AS age_days
FROM grid
ASOF JOIN observations seen
    ON seen.master_id = grid.master_id AND seen.region_code = grid.region_code
        AND stock_date >= observed_on
