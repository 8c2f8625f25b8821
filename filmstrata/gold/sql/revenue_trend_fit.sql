WITH points AS (
    SELECT primary_genre, ln(budget_musd) AS x, ln(revenue_musd) AS y
    FROM ({{measured_films}})
    WHERE genres IS NOT NULL AND budget_musd > 0 AND revenue_musd > 0
)
SELECT primary_genre, count(*) AS n_movies, regr_intercept(y, x) AS intercept,
       regr_slope(y, x) AS slope, regr_r2(y, x) AS r_squared
FROM points
GROUP BY primary_genre
HAVING n_movies >= 3 AND count(DISTINCT x) >= 2 AND count(DISTINCT y) >= 2
