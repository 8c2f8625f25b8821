SELECT belongs_to_collection, count(*) AS n_movies,
       sum(budget_musd) AS total_budget_musd, avg(budget_musd) AS mean_budget_musd,
       sum(revenue_musd) AS total_revenue_musd, avg(revenue_musd) AS mean_revenue_musd,
       avg(vote_average) AS mean_rating
FROM movies
WHERE belongs_to_collection IS NOT NULL
GROUP BY belongs_to_collection
HAVING n_movies >= 2
