SELECT * EXCLUDE (status, budget, revenue, movie_id, fetched_at, identified, complete, released)
FROM ({{deciding_bundles}})
WHERE complete AND released
