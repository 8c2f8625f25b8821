SELECT release_year, coalesce(sum(revenue_musd), 0) AS total_revenue_musd
FROM ({{measured_films}})
WHERE release_year IS NOT NULL
GROUP BY release_year
