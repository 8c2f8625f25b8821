SELECT movie_id, status, count(*) AS n_requests,
       make_timestamp(epoch_us(min(requested_at))) AS first_requested_at
FROM movie_requests JOIN ({{bronze_landing}}) USING (movie_id)
GROUP BY movie_id, status
