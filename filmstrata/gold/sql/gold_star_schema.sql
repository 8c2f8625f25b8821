WITH films AS (
    SELECT DISTINCT ON (d.id) d.id, d.revenue_musd, b.movie, b.credits
    FROM ({{deciding_bundles}}) d JOIN bundles b USING (movie_id, fetched_at)
    WHERE complete AND released
), entries (film, revenue_musd, dimension, member_id, name) AS (
    SELECT id, revenue_musd, 'genre', e.id, e.name FROM films, unnest(movie.genres) t(e)
    UNION SELECT id, revenue_musd, 'company', e.id, e.name
    FROM films, unnest(movie.production_companies) t(e)
    UNION SELECT id, revenue_musd, 'collection', e.id, e.name
    FROM films, unnest([movie.belongs_to_collection]) t(e)
    UNION SELECT id, revenue_musd, 'person', e.id, e.name FROM films, unnest(credits."cast") t(e)
    UNION SELECT id, revenue_musd, 'person', e.id, e.name FROM films, unnest(credits.crew) t(e)
), usual_names AS (
    SELECT dimension, member_id, name AS member_name
    FROM entries WHERE trim(name, ' ') <> ''
    GROUP BY dimension, member_id, name
    QUALIFY row_number() OVER (PARTITION BY dimension, member_id ORDER BY count(*) DESC, name) = 1
)
SELECT dimension, member_id, member_name, count(*) AS n_movies,
       sum(revenue_musd) AS total_revenue_musd
FROM (SELECT DISTINCT film, revenue_musd, dimension, member_id FROM entries)
LEFT JOIN usual_names USING (dimension, member_id)
WHERE member_id IS NOT NULL
GROUP BY ALL
