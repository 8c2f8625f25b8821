WITH asked AS (
    SELECT movie_id, max(requested_at) AS asked_at FROM movie_requests GROUP BY movie_id
), settled AS (
    SELECT movie_id, received_at FROM ({{usable_details}})
    UNION ALL
    SELECT movie_id, received_at FROM detail_responses WHERE http_status = 404
)
SELECT movie_id, make_timestamp(epoch_us(asked_at)) AS requested_at
FROM asked a
WHERE NOT EXISTS (FROM settled s WHERE s.movie_id = a.movie_id AND s.received_at >= a.asked_at)
