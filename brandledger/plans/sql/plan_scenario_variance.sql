-- uses: plan_months
SELECT
    catalog_brand,
    month_start,
    max(planned_units) FILTER (scenario = 'operating') AS operating_units,
    max(planned_units) FILTER (scenario = 'estimate') AS estimate_units,
    estimate_units - operating_units AS units_change,
    month_start BETWEEN '2026-02-01' AND '2026-05-01' AS in_plan_months
FROM plan_months
WHERE scenario IN ('operating', 'estimate')
GROUP BY catalog_brand, month_start
