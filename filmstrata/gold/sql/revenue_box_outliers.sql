SELECT id, title, is_franchise, revenue_musd, side
FROM ({{fenced_revenues}})
WHERE side IS NOT NULL
