WITH named AS MATERIALIZED (
    SELECT TRY_CAST(regexp_extract(file_name, '^movie_id=(0|-?[1-9]\d*)\.json$', 1) AS BIGINT)
               AS movie_id, body
    FROM ({{file_verdicts}}) WHERE readable
), landed AS (
    SELECT * REPLACE (coalesce(fetched_at, 0) AS fetched_at)
    FROM (SELECT movie_id, unnest(json_transform(body, {{document_shape}})) FROM named)
    WHERE movie_id IS NOT NULL
), due AS (
    WITH bundles AS (FROM landed) FROM ({{refetch_list}})
), later_details AS (
    SELECT d.* FROM detail_responses d JOIN due USING (movie_id)
    WHERE floor(epoch_us(received_at) / 1e6) > last_fetched_at
), fresh AS (
    WITH detail_responses AS (FROM later_details)
    SELECT movie_id, unnest(json_transform(
        json_object('movie', movie::JSON, 'credits', credits::JSON, 'fetched_at', fetched_at),
        {{document_shape}}))
    FROM ({{raw_bundles}})
), films AS (
    WITH bundles AS (FROM landed UNION ALL FROM fresh) FROM ({{silver_build}})
)
SELECT movie_id, reason, fetched_at IS NOT NULL AS refreshed,
       coalesce(fetched_at, last_fetched_at) AS fetched_at,
       title, revenue_musd, vote_count, cast_names, director
FROM due LEFT JOIN fresh USING (movie_id) LEFT JOIN films ON films.id = movie_id
