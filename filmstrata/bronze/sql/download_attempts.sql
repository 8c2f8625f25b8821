WITH calls AS (
    SELECT movie_id, fetch_id IN (SELECT fetch_id FROM ({{usable_details}})) AS usable,
           dense_rank() OVER (PARTITION BY movie_id ORDER BY received_at, fetch_id) AS turn
    FROM detail_responses
), films AS (
    SELECT bool_or(usable) AS succeeded,
           coalesce(min(turn) FILTER (usable), max(turn)) AS n_attempts
    FROM calls
    GROUP BY movie_id
)
SELECT succeeded, n_attempts, count(*) AS n_movies FROM films GROUP BY ALL
