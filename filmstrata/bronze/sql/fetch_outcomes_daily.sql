WITH calls AS (
    SELECT *, 'details' AS endpoint FROM detail_responses
    UNION
    SELECT *, 'credits' FROM credit_responses
)
SELECT make_timestamp(epoch_us(received_at))::DATE AS fetch_date, endpoint,
       CASE WHEN http_status IS NULL AND failure = 'timeout' THEN 'timeout'
            WHEN http_status IS NULL THEN 'connection'
            WHEN http_status = 404 THEN 'not_found'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN json_valid(body) IS NOT TRUE THEN 'bad_body'
            WHEN json_type(body) <> 'OBJECT' OR len(json_keys(body)) = 0 THEN 'bad_body'
            ELSE 'ok' END AS outcome,
       count(*) AS n_calls, count(DISTINCT movie_id) AS n_movies
FROM calls
GROUP BY ALL
