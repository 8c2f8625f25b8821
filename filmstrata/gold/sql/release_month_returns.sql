SELECT month(release_date)::INT AS release_month,
       count(*) AS n_movies, sum(revenue_musd) / sum(budget_musd) AS pooled_roi,
       avg(is_loss) AS loss_share, avg(is_hit) AS hit_share, quantile_disc(roi, 0.5) AS median_roi
FROM ({{film_returns}})
WHERE release_date IS NOT NULL
GROUP BY 1
