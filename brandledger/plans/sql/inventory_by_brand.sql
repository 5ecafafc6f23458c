-- uses: owned_inventory
SELECT
    catalog_brand,
    max(snapshot_date) AS inv_asof_date,
    sum(quantity)::BIGINT AS inventory_units,
    sum(inventory_value_usd) AS inventory_value_usd
FROM owned_inventory
GROUP BY catalog_brand
