SELECT actor, count(*) AS approx_movies
FROM ({{film_roles}})
GROUP BY actor
HAVING approx_movies * 200 >= (SELECT count(*) FROM movies)
