SELECT grouping(release_year, primary_genre, is_franchise)::INT AS rolled_up,
       release_year, primary_genre, is_franchise,
       count(*) AS n_movies, count(DISTINCT director) AS n_directors,
       sum(budget_musd) AS total_budget_musd, sum(revenue_musd) AS total_revenue_musd,
       avg(vote_average) AS mean_rating
FROM ({{measured_films}})
GROUP BY CUBE (release_year, primary_genre, is_franchise)
HAVING n_movies > 0
