-- Each film's earliest usable details, with the credits of the same fetch.
SELECT d.movie_id, d.fetch_id, floor(epoch_us(d.received_at) / 1e6)::BIGINT AS fetched_at,
       d.body AS movie, c.body AS credits
FROM ({{usable_details}}) d
LEFT JOIN ({{usable_credits}}) c USING (fetch_id)
QUALIFY row_number() OVER (PARTITION BY d.movie_id ORDER BY d.received_at, d.fetch_id) = 1
