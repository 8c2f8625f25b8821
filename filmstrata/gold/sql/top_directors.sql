SELECT director, count(*) AS n_movies, sum(revenue_musd) AS total_revenue_musd,
       avg(roi) AS mean_roi, avg(vote_average) AS mean_rating
FROM ({{measured_films}})
WHERE director IS NOT NULL
GROUP BY director
HAVING n_movies >= 2
