WITH levels AS (
    SELECT
        master_id, region_code, snapshot_date,
        greatest(sum(quantity), 0) AS level, ifnull(sum(inventory_value_usd), 0) AS value
    FROM (FROM daily_inventories UNION ALL BY NAME FROM inventory_history)
    WHERE master_id IS NOT NULL AND quantity IS NOT NULL AND region_code IN ('US', 'CA')
        AND snapshot_date <= '2026-02-11' AND NOT ifnull(is_virtual, false)
        AND subsidiary_entity NOT ILIKE '%no%ownership%' AND stock_condition NOT ILIKE '%on%order%'
    GROUP BY ALL
), moves AS (
    SELECT *, level - lag(level, 1, 0) OVER (PARTITION BY master_id, region_code ORDER BY snapshot_date) AS move
    FROM levels
), lots AS (
    SELECT
        *,
        sum(greatest(move, 0)) OVER (item ORDER BY snapshot_date) AS received_so_far,
        sum(greatest(-move, 0)) OVER item AS taken,
        min(snapshot_date) OVER item AS first_seen,
        max(snapshot_date) OVER item AS last_seen,
        arg_max_null(value / nullif(level, 0), snapshot_date) OVER item AS unit_value
    FROM moves
    WINDOW item AS (PARTITION BY master_id, region_code)
)
SELECT
    master_id, region_code, snapshot_date AS received_on, last_seen, move::BIGINT AS received_units,
    least(move, received_so_far - taken)::BIGINT AS remaining_units,
    snapshot_date = first_seen AS is_opening, (last_seen - snapshot_date)::INT AS age_days,
    unit_value * remaining_units AS remaining_value_usd
FROM lots
WHERE remaining_units > 0
