WITH measures AS (
    SELECT unnest(['budget_musd', 'popularity', 'revenue_musd', 'vote_average']) AS name
), pairs AS (
    SELECT a.name AS measure_a, b.name AS measure_b
    FROM measures a JOIN measures b ON a.name < b.name
), known AS (
    SELECT id, name, value
    FROM movies UNPIVOT (value FOR name IN (budget_musd, popularity, revenue_musd, vote_average))
), points AS (
    SELECT a.name AS measure_a, b.name AS measure_b, a.value AS x, b.value AS y,
           rank() OVER (PARTITION BY a.name, b.name ORDER BY a.value)
               + (count(*) OVER (PARTITION BY a.name, b.name, a.value) - 1) / 2 AS x_rank,
           rank() OVER (PARTITION BY a.name, b.name ORDER BY b.value)
               + (count(*) OVER (PARTITION BY a.name, b.name, b.value) - 1) / 2 AS y_rank
    FROM known a JOIN known b ON a.id = b.id AND a.name < b.name
)
SELECT measure_a, measure_b, count(x) AS n_movies,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
       if(min(x) < max(x) AND min(y) < max(y), corr(x_rank, y_rank), NULL) AS spearman
FROM pairs LEFT JOIN points USING (measure_a, measure_b)
GROUP BY measure_a, measure_b
