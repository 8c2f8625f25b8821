SELECT file_name,
       TRY_CAST(body ->> '$.movie.id' AS BIGINT) AS id,
       body ->> '$.movie.title' AS title,
       CASE WHEN regexp_full_match(body ->> '$.movie.release_date', '\d{4}-\d{2}-\d{2}')
            THEN TRY_CAST(body ->> '$.movie.release_date' AS DATE) END AS release_date,
       TRY_CAST(body ->> '$.movie.budget' AS DOUBLE) AS budget,
       TRY_CAST(body ->> '$.movie.revenue' AS DOUBLE) AS revenue,
       TRY_CAST(body ->> '$.movie.runtime' AS DOUBLE) AS runtime,
       TRY_CAST(body ->> '$.movie.vote_count' AS BIGINT) AS vote_count,
       TRY_CAST(body ->> '$.movie.vote_average' AS DOUBLE) AS vote_average,
       TRY_CAST(body ->> '$.movie.popularity' AS DOUBLE) AS popularity,
       body ->> '$.movie.status' AS status,
       TRY_CAST(body ->> '$.credits.id' AS BIGINT) AS credits_id,
       TRY_CAST(body ->> '$.fetched_at' AS BIGINT) AS fetched_at
FROM ({{file_verdicts}})
WHERE readable
