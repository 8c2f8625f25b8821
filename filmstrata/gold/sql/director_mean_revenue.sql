SELECT director, avg(revenue_musd) AS mean_revenue_musd
FROM movies
WHERE director IS NOT NULL
GROUP BY director
