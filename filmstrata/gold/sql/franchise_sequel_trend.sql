SELECT id, belongs_to_collection, row_number() OVER entries AS entry_no,
       (release_date - lag(release_date) OVER entries)::INT AS days_since_previous,
       revenue_musd - lag(revenue_musd) OVER entries AS revenue_change_musd,
       coalesce(sum(revenue_musd) OVER entries, 0) AS running_revenue_musd
FROM movies
WHERE belongs_to_collection IS NOT NULL AND release_date IS NOT NULL
WINDOW entries AS (PARTITION BY belongs_to_collection ORDER BY release_date, id)
QUALIFY count(*) OVER (PARTITION BY belongs_to_collection) >= 2
