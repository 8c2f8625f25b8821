SELECT is_franchise, count(*) AS n_movies, avg(revenue_musd) AS mean_revenue_musd,
       quantile_disc(roi, 0.5) AS median_roi, avg(budget_musd) AS mean_budget_musd,
       avg(popularity) AS mean_popularity, avg(vote_average) AS mean_rating
FROM ({{measured_films}})
GROUP BY is_franchise
