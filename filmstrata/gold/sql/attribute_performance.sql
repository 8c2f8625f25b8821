SELECT attribute, token, count(*) AS n_movies, sum(revenue_musd) AS total_revenue_musd,
       quantile_disc(roi, 0.5) AS median_roi, avg(vote_average) AS mean_rating
FROM (SELECT DISTINCT * FROM ({{listed_tokens}}) WHERE trim(token, ' ') <> '')
JOIN ({{measured_films}}) USING (id)
GROUP BY attribute, token
