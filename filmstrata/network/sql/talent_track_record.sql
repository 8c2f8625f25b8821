WITH played AS (
    SELECT id, actor, release_date, revenue_musd FROM ({{film_roles}}) JOIN movies USING (id)
), actor_records AS (
    SELECT film.id, avg(earlier.revenue_musd) AS mean
    FROM played film JOIN played earlier
        ON earlier.actor = film.actor AND earlier.release_date < film.release_date
    GROUP BY film.id, film.actor
)
SELECT film.id, film.revenue_musd, count(earlier.revenue_musd) AS director_prior_movies,
       avg(earlier.revenue_musd) AS director_prior_mean_musd,
       (SELECT count(mean)::INT FROM actor_records r WHERE r.id = film.id) AS n_actors_with_record,
       (SELECT avg(mean) FROM actor_records r WHERE r.id = film.id) AS cast_prior_mean_musd
FROM movies film LEFT JOIN movies earlier
    ON earlier.director = film.director AND earlier.release_date < film.release_date
WHERE film.release_date IS NOT NULL
GROUP BY film.id, film.revenue_musd
