SELECT kpi, place, id, title, vote_count, vote_average, popularity
FROM ({{ranked_lists}})
WHERE kpi IN ('votes', 'top_rates', 'least_rated_movie', 'popularity')
