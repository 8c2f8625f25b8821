SELECT id, vote_average, popularity, revenue_musd, revenue_musd * 0.15 AS bubble_size
FROM movies
WHERE vote_average IS NOT NULL AND popularity IS NOT NULL AND revenue_musd IS NOT NULL
