WITH newest AS (
    SELECT DISTINCT ON (movie.id) movie.status AS status, nullif(movie.revenue, 0) / 1e6 AS revenue,
           list_distinct([e.id FOR e IN credits.crew IF e.job = 'Director']) AS people
    FROM bundles WHERE movie.id IS NOT NULL ORDER BY fetched_at DESC, movie_id DESC
), credited AS (
    SELECT unnest(people) AS person_id, len(people) AS n_people, revenue
    FROM newest WHERE status = 'Released'
)
SELECT person_id, count(*) AS n_movies, count(*) FILTER (n_people > 1) AS n_codirected,
       sum(revenue) AS total_revenue_musd, sum(revenue / n_people) AS shared_revenue_musd
FROM credited
GROUP BY person_id
