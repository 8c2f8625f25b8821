WITH fetches AS (SELECT * FROM ({{dated_bundles}}) WHERE movie IS NOT NULL),
states AS (
    SELECT m.fetch_month, f.movie.status = 'Released' AS released, f.movie.revenue AS revenue,
           f.movie.vote_count AS votes
    FROM (SELECT DISTINCT fetch_month FROM fetches) m
    JOIN fetches f ON f.fetch_month <= m.fetch_month
    QUALIFY row_number() OVER (PARTITION BY m.fetch_month, f.movie_id
                               ORDER BY f.fetched_at DESC) = 1
)
SELECT fetch_month, count(*) AS n_movies, count(*) FILTER (released) AS n_released,
       coalesce(sum(revenue) FILTER (released), 0) / 1e6 AS total_revenue_musd,
       coalesce(sum(votes) FILTER (released), 0)::BIGINT AS total_votes
FROM states
GROUP BY fetch_month
