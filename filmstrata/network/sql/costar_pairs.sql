WITH roles AS (SELECT *, count(*) OVER (PARTITION BY actor) AS n_films FROM ({{film_roles}}))
SELECT a.actor AS actor_a, b.actor AS actor_b, count(*) AS n_movies,
       sum(revenue_musd) AS total_revenue_musd,
       n_movies / (a.n_films + b.n_films - n_movies) AS overlap
FROM roles a JOIN roles b USING (id) JOIN movies USING (id)
WHERE a.actor < b.actor
GROUP BY a.actor, b.actor, a.n_films, b.n_films
HAVING n_movies >= 2
