SELECT actor, count(*) AS n_movies, min(release_date) AS first_release,
       max(release_date) AS last_release, sum(revenue_musd) AS total_revenue_musd,
       avg(vote_average) AS mean_rating,
       first(id ORDER BY revenue_musd DESC, id) FILTER (revenue_musd IS NOT NULL) AS top_movie_id
FROM ({{film_roles}}) JOIN movies USING (id)
GROUP BY actor
HAVING n_movies >= 2
