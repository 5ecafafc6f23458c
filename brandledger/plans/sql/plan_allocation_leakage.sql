-- uses: plan_day_shares
SELECT
    scenario, catalog_brand, month_start,
    ifnull(max(planned_units), 0) AS planned_units,
    ifnull(max(planned_units), 0) * fsum(share) AS allocated_units
FROM plan_day_shares
WHERE catalog_brand IS NOT NULL
GROUP BY scenario, catalog_brand, month_start
