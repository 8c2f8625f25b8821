SELECT d.fetch_id, d.movie_id, c.body IS NOT NULL AS has_credits,
       epoch_us(c.received_at) - epoch_us(d.received_at) AS wait_micros,
       CASE WHEN json_type(c.body, '$.cast') = 'ARRAY'
            THEN json_array_length(c.body, '$.cast')::INT END AS cast_size
FROM ({{usable_details}}) d
LEFT JOIN ({{usable_credits}}) c
  ON c.fetch_id = d.fetch_id
 AND epoch_us(c.received_at) - epoch_us(d.received_at) BETWEEN 0 AND 30000000
