-- Each film's newest cleaned bundle that has an id and a title.
SELECT * FROM ({{cleaned_bundles}})
WHERE identified
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, movie_id DESC) = 1
