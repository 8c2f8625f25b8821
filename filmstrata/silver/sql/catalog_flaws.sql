WITH names AS ({{listed_names}}), findings AS (
    SELECT 'tiny_budget' AS flaw, list(id) AS ids FROM movies WHERE budget_musd < 0.001
    UNION ALL SELECT 'negative_revenue', list(id) FROM movies WHERE revenue_musd < 0
    UNION ALL SELECT 'no_release_date', list(id) FROM movies WHERE release_date IS NULL
    UNION ALL SELECT 'rating_without_votes', list(id) FROM movies
              WHERE vote_average IS NOT NULL AND coalesce(vote_count, 0) <= 0
    UNION ALL SELECT 'blank_poster_path', list(id) FROM movies WHERE trim(poster_path, ' ') = ''
    UNION ALL SELECT 'blank_name', list(DISTINCT id) FROM names WHERE trim(name, ' ') = ''
    UNION ALL SELECT 'padded_name', list(DISTINCT id) FROM names WHERE trim(name, ' ') <> name
    UNION ALL SELECT 'repeated_name', list(DISTINCT id)
              FROM (SELECT id FROM names GROUP BY id, attribute, name HAVING count(*) > 1)
)
SELECT flaw, coalesce(len(ids), 0) AS n_movies, list_min(ids) AS first_id FROM findings
