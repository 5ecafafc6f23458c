-- uses: plan_months
FROM plan_months WHERE scenario = 'operating' AND month_start BETWEEN '2026-02-01' AND '2026-05-01'
