SELECT id, title, budget_musd, revenue_musd, profit_musd, roi, is_franchise
FROM ({{measured_films}})
