SELECT floor(budget_musd / 10)::BIGINT * 10 AS budget_from_musd,
       floor(revenue_musd / 50)::BIGINT * 50 AS revenue_from_musd,
       count(*) AS n_movies, count(*) FILTER (revenue_musd < 5 * budget_musd) AS n_under_line,
       avg(vote_average) AS mean_rating
FROM movies
WHERE budget_musd IS NOT NULL AND revenue_musd IS NOT NULL
GROUP BY ALL
