SELECT primary_genre, count(*) AS n_movies, avg(roi) AS mean_roi
FROM ({{measured_films}})
WHERE genres IS NOT NULL AND roi IS NOT NULL
GROUP BY primary_genre
