WITH totals AS (
    SELECT primary_genre, release_year, count(*) AS n_movies,
           sum(revenue_musd) AS total_revenue_musd
    FROM ({{measured_films}})
    WHERE genres IS NOT NULL AND release_date IS NOT NULL AND revenue_musd > 0
    GROUP BY ALL
)
SELECT t.*,
       t.total_revenue_musd / sum(t.total_revenue_musd) OVER (PARTITION BY t.release_year)
           AS year_share,
       t.total_revenue_musd / earlier.total_revenue_musd AS growth_factor
FROM totals t
LEFT JOIN totals earlier
  ON earlier.primary_genre = t.primary_genre AND earlier.release_year = t.release_year - 1
