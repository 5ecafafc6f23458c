-- uses: normalize_plan
SELECT scenario, catalog_brand, month_start, sum(units) AS planned_units
FROM normalize_plan
WHERE month_start IS NOT NULL
GROUP BY ALL
