WITH documents AS MATERIALIZED (
    SELECT file_name, body FROM ({{file_verdicts}}) WHERE readable
    UNION ALL
    SELECT 'movie_id=' || movie_id || '.json',
           json_object('movie', movie::JSON, 'credits', credits::JSON,
                       'fetched_at', fetched_at)::VARCHAR
    FROM ({{raw_bundles}}) JOIN ({{bronze_landing}}) USING (movie_id)
    WHERE status = 'saved'
), bundles AS (
    -- The file name takes the place of movie_id, as the last word between two bundles of a film.
    SELECT file_name AS movie_id, unnest(json_transform(body, {{document_shape}}))
    FROM documents
), movies AS ({{silver_build}})
SELECT kpi, place, id, title, metric_value FROM ({{ranked_lists}})
