SELECT id, budget_musd, revenue_musd, 5 * budget_musd AS line_revenue_musd,
       (SELECT max(budget_musd) FROM movies) AS max_budget_musd
FROM movies
WHERE budget_musd IS NOT NULL AND revenue_musd IS NOT NULL
