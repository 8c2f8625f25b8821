SELECT id, title, budget_musd, revenue_musd, profit_musd, roi
FROM ({{measured_films}})
WHERE revenue_musd < 5 * budget_musd
