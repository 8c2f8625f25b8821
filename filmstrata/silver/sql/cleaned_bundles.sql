-- Every row of bundles, flattened and cleaned, with the results of the row tests.
WITH flat AS (
    SELECT movie_id, fetched_at, movie, credits,
           movie.belongs_to_collection.name AS collection,
           array_to_string([e.name FOR e IN movie.genres], '|') AS genre_names,
           array_to_string([e.name FOR e IN movie.production_companies], '|') AS companies,
           array_to_string([e.name FOR e IN movie.production_countries], '|') AS countries,
           array_to_string([e.english_name FOR e IN movie.spoken_languages], '|') AS languages,
           array_to_string([e.name FOR e IN credits."cast"[1:30]], '|') AS leading_cast,
           [e.name FOR e IN credits.crew IF e.job = 'Director'][1] AS first_director,
           ['no data', 'n/a', 'na', 'none', 'null', 'tbd', 'unknown', ''] AS placeholders
    FROM bundles
), cleaned AS (
    SELECT movie.id AS id,
           movie.title AS title,
           CASE WHEN lower(trim(movie.tagline, ' ')) NOT IN placeholders
                THEN movie.tagline END AS tagline,
           CASE WHEN regexp_full_match(movie.release_date, '\d{4}-\d{2}-\d{2}')
                THEN TRY_CAST(movie.release_date AS DATE) END AS release_date,
           CASE WHEN trim(genre_names, ' ') <> '' THEN genre_names END AS genres,
           CASE WHEN trim(collection, ' ') <> '' THEN collection END AS belongs_to_collection,
           movie.original_language AS original_language,
           nullif(movie.budget, 0) / 1e6 AS budget_musd,
           nullif(movie.revenue, 0) / 1e6 AS revenue_musd,
           CASE WHEN trim(companies, ' ') <> '' THEN companies END AS production_companies,
           CASE WHEN trim(countries, ' ') <> '' THEN countries END AS production_countries,
           movie.vote_count AS vote_count,
           CASE WHEN movie.vote_count IS DISTINCT FROM 0 THEN movie.vote_average END
               AS vote_average,
           movie.popularity AS popularity,
           nullif(movie.runtime, 0) AS runtime,
           CASE WHEN lower(trim(movie.overview, ' ')) NOT IN placeholders
                THEN movie.overview END AS overview,
           CASE WHEN trim(languages, ' ') <> '' THEN languages END AS spoken_languages,
           movie.poster_path AS poster_path,
           CASE WHEN trim(leading_cast, ' ') <> '' THEN leading_cast END AS cast_names,
           len(credits."cast")::INT AS cast_size,
           CASE WHEN trim(first_director, ' ') <> '' THEN first_director END AS director,
           len(credits.crew)::INT AS crew_size,
           movie.status AS status,
           nullif(movie.budget, 0) AS budget,
           nullif(movie.revenue, 0) AS revenue,
           movie_id, fetched_at
    FROM flat
)
SELECT *,
       coalesce(id IS NOT NULL AND trim(title, ' ') <> '', false) AS identified,
       list_count([UNPACK(COLUMNS(* EXCLUDE (movie_id, fetched_at))::VARCHAR)]) >= 10 AS complete,
       status IS NOT DISTINCT FROM 'Released' AS released
FROM cleaned
