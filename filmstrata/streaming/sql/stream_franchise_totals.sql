WITH movies AS ({{silver_build}})
SELECT belongs_to_collection, n_movies, total_budget_musd, total_revenue_musd, mean_rating
FROM ({{top_franchises}})
