SELECT 'attribute_value_counts' AS analysis, count(*) AS n_rows FROM ({{attribute_value_counts}})
UNION ALL SELECT 'attribute_token_counts', count(*) FROM ({{attribute_token_counts}})
UNION ALL SELECT 'search_genres_actor', count(*) FROM ({{search_genres_actor}})
UNION ALL SELECT 'search_actor_director', count(*) FROM ({{search_actor_director}})
UNION ALL SELECT 'franchise_vs_standalone', count(*) FROM ({{franchise_vs_standalone}})
UNION ALL SELECT 'top_franchises', count(*) FROM ({{top_franchises}})
UNION ALL SELECT 'top_directors', count(*) FROM ({{top_directors}})
UNION ALL SELECT 'chart_revenue_vs_budget', count(*) FROM ({{chart_revenue_vs_budget}})
UNION ALL SELECT 'under_five_times_budget', count(*) FROM ({{under_five_times_budget}})
UNION ALL SELECT 'roi_by_primary_genre', count(*) FROM ({{roi_by_primary_genre}})
UNION ALL SELECT 'chart_popularity_vs_rating', count(*) FROM ({{chart_popularity_vs_rating}})
UNION ALL SELECT 'yearly_revenue', count(*) FROM ({{yearly_revenue}})
UNION ALL SELECT 'revenue_box_by_franchise', count(*) FROM ({{revenue_box_by_franchise}})
UNION ALL SELECT 'revenue_box_outliers', count(*) FROM ({{revenue_box_outliers}})
UNION ALL SELECT 'chart_top_profit', count(*) FROM ({{chart_top_profit}})
UNION ALL SELECT 'director_total_revenue', count(*) FROM ({{director_total_revenue}})
UNION ALL SELECT 'director_mean_revenue', count(*) FROM ({{director_mean_revenue}})
