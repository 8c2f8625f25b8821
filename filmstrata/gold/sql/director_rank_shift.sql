WITH totals AS (
    SELECT director, count(*) AS n_movies,
           sum(round(revenue_musd * 1e6)::BIGINT)::BIGINT AS total_revenue_usd,
           total_revenue_usd / n_movies AS mean_revenue_usd
    FROM movies WHERE director IS NOT NULL AND revenue_musd IS NOT NULL GROUP BY director
)
SELECT *, rank() OVER (ORDER BY total_revenue_usd DESC) AS total_rank,
       rank() OVER (ORDER BY mean_revenue_usd DESC) AS mean_rank,
       total_rank - mean_rank AS places_gained
FROM totals
