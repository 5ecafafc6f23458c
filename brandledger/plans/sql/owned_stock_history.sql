SELECT snapshot_date, master_id, region_code, quantity, inventory_value_usd
FROM (FROM daily_inventories UNION ALL BY NAME FROM inventory_history)
WHERE region_code IN ('US', 'CA') AND snapshot_date <= DATE '2026-02-11'
    AND NOT regexp_matches(subsidiary_entity, 'no.*ownership', 'is')
    AND NOT regexp_matches(stock_condition, 'on.*order', 'is')
    AND is_virtual IS NOT TRUE
