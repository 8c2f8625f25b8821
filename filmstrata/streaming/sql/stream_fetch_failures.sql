WITH calls AS (SELECT DISTINCT fetch_id, received_at, http_status FROM detail_responses),
placed AS (
    SELECT http_status, floor(epoch_us(received_at) / 9e8)::BIGINT - unnest(range(4)) AS quarter
    FROM calls
)
SELECT make_timestamp(quarter * 900000000) AS window_start, count(*) AS n_calls,
       count(*) FILTER (http_status = 404) AS n_not_found,
       count(*) FILTER (http_status = 429) AS n_rate_limited,
       count(*) FILTER (http_status IS NULL OR (http_status >= 400 AND http_status <> 404))
           AS n_failed,
       n_failed / n_calls AS failure_rate
FROM placed
GROUP BY quarter
