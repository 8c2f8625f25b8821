WITH totals AS (
    SELECT director, coalesce(sum(revenue_musd), 0) AS total_revenue_musd
    FROM movies WHERE director IS NOT NULL GROUP BY director
)
SELECT row_number() OVER (ORDER BY round(total_revenue_musd, 6) DESC, director)::INT AS place, *
FROM totals
QUALIFY place <= 10
