SELECT movie_id, fetch_id, fetched_at, movie ->> '$.title' AS title,
       credits IS NOT NULL AS has_credits,
       CASE WHEN json_type(credits, '$.cast') = 'ARRAY'
            THEN json_array_length(credits, '$.cast')::INT END AS cast_size,
       CASE WHEN json_type(credits, '$.crew') = 'ARRAY'
            THEN json_array_length(credits, '$.crew')::INT END AS crew_size
FROM ({{raw_bundles}})
