-- Each fetch once, with its month.
SELECT DISTINCT ON (movie_id, fetched_at) * FROM ({{dated_bundles}})
