-- uses: owned_stock_history
SELECT as_of, master_id,
    (arg_max(units, snapshot_date) FILTER (snapshot_date <= as_of))::BIGINT AS stock_units,
    (as_of - max(snapshot_date) FILTER (snapshot_date <= as_of))::INTEGER AS snapshot_age_days,
    bool_or(units <= 0) FILTER (snapshot_date - as_of BETWEEN 1 AND 91) AS ran_out
FROM (
    SELECT master_id, snapshot_date, sum(quantity) AS units
    FROM owned_stock_history
    WHERE master_id IS NOT NULL AND quantity IS NOT NULL
    GROUP BY ALL
), (VALUES (DATE '2025-11-12'), (DATE '2026-02-11')) AS days (as_of)
GROUP BY as_of, master_id
HAVING min(snapshot_date) <= as_of
