-- uses: weekly_actuals
SELECT
    catalog_brand,
    coalesce(sum(revenue) FILTER (age = 5), 0) AS rev_wk_5,
    coalesce(sum(revenue) FILTER (age = 4), 0) AS rev_wk_4,
    coalesce(sum(revenue) FILTER (age = 3), 0) AS rev_wk_3,
    coalesce(sum(revenue) FILTER (age = 2), 0) AS rev_wk_2,
    coalesce(sum(revenue) FILTER (age = 1), 0) AS rev_wk_1,
    coalesce(sum(revenue) FILTER (age = 0), 0) AS rev_wk_0,
    coalesce(sum(units) FILTER (age = 5), 0)::BIGINT AS units_wk_5,
    coalesce(sum(units) FILTER (age = 4), 0)::BIGINT AS units_wk_4,
    coalesce(sum(units) FILTER (age = 3), 0)::BIGINT AS units_wk_3,
    coalesce(sum(units) FILTER (age = 2), 0)::BIGINT AS units_wk_2,
    coalesce(sum(units) FILTER (age = 1), 0)::BIGINT AS units_wk_1,
    coalesce(sum(units) FILTER (age = 0), 0)::BIGINT AS units_wk_0
FROM (SELECT *, (DATE '2026-02-01' - week_start_date) // 7 AS age FROM weekly_actuals)
GROUP BY catalog_brand
