SELECT list_max([e FOR e IN [0, 1, 10, 50, 100] IF e <= budget_musd])::DOUBLE AS budget_from_musd,
       count(*) AS n_movies, sum(revenue_musd) / sum(budget_musd) AS pooled_roi,
       avg(is_loss) AS loss_share, avg(is_hit) AS hit_share, quantile_disc(roi, 0.5) AS median_roi
FROM ({{film_returns}})
GROUP BY 1
