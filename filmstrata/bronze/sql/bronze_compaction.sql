SELECT fetch_month,
       count(DISTINCT (movie_id, fetched_at)) AS n_bundles,
       count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT (movie_id, fetched_at)) FILTER (credits IS NULL) AS n_without_credits,
       count(*) - n_bundles AS n_repeats_dropped
FROM ({{dated_bundles}})
GROUP BY fetch_month
