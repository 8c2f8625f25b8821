SELECT id, min(id) OVER same AS canonical_id, count(*) OVER same AS group_size
FROM movies
WHERE release_date IS NOT NULL
WINDOW same AS (PARTITION BY release_date, lower(trim(title, ' ')))
QUALIFY group_size >= 2
