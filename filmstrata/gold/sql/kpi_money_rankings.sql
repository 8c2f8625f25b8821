SELECT kpi, place, id, title, revenue_musd, budget_musd, profit_musd, roi
FROM ({{ranked_lists}})
WHERE kpi IN ('top_revenue', 'top_budget', 'top_profit', 'low_profit', 'top_roi', 'low_roi')
