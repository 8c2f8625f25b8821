WITH both_catalogues AS (
    SELECT release_date, revenue_musd, false AS merged FROM movies
    UNION ALL
    SELECT release_date, revenue_musd, true FROM ({{silver_upsert}})
)
SELECT year(release_date)::INT AS release_year,
       count(*) FILTER (NOT merged) AS n_before, count(*) FILTER (merged) AS n_after,
       coalesce(sum(revenue_musd) FILTER (NOT merged), 0) AS revenue_before_musd,
       coalesce(sum(revenue_musd) FILTER (merged), 0) AS revenue_after_musd
FROM both_catalogues
WHERE release_date IS NOT NULL
GROUP BY release_year
