SELECT actor, director, count(*) AS n_movies, sum(revenue_musd) AS total_revenue_musd,
       avg(vote_average) AS mean_rating
FROM ({{film_roles}}) JOIN movies USING (id)
WHERE director IS NOT NULL
GROUP BY actor, director
HAVING n_movies >= 2
