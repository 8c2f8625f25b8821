-- Each film with each of its distinct, non-blank cast names.
SELECT DISTINCT id, actor
FROM (SELECT id, unnest(string_split(cast_names, '|')) AS actor FROM movies)
WHERE trim(actor, ' ') <> ''
