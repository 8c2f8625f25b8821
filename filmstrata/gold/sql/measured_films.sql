-- The catalogue with every derived measure and dimension.
SELECT *, revenue_musd - budget_musd AS profit_musd,
       revenue_musd / nullif(budget_musd, 0) AS roi,
       belongs_to_collection IS NOT NULL AS is_franchise,
       year(release_date)::INT AS release_year,
       string_split(genres, '|')[1] AS primary_genre
FROM movies
