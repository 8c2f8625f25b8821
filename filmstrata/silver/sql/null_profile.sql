WITH counts AS (
    SELECT count(*) AS n_rows,
           count(COLUMNS(* EXCLUDE (movie_id, fetched_at, identified, complete, released)))
    FROM ({{cleaned_bundles}})
)
SELECT column_name, n_rows - n_known AS n_null, n_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_known)
