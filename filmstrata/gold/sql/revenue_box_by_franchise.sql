SELECT is_franchise, count(*) AS n_movies, q1, median_revenue, q3,
       least(min(revenue_musd) FILTER (side IS DISTINCT FROM 'low'), q1) AS whisker_low,
       greatest(max(revenue_musd) FILTER (side IS DISTINCT FROM 'high'), q3) AS whisker_high,
       count(side) AS n_outliers
FROM ({{fenced_revenues}})
GROUP BY is_franchise, q1, median_revenue, q3
