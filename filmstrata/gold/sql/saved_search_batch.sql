WITH searches AS (
    SELECT *, coalesce([lower(g) FOR g IN genres IF g IS NOT NULL], []) AS all_genres
    FROM saved_searches
)
SELECT search_id,
       row_number() OVER (
           PARTITION BY search_id
           ORDER BY vote_average DESC NULLS LAST, vote_count DESC NULLS LAST, id
       )::INT AS place,
       id, title, vote_average, count(*) OVER (PARTITION BY search_id) AS n_matches
FROM searches s JOIN movies m
  ON (len(all_genres) = 0 OR list_has_all(string_split(lower(m.genres), '|'), all_genres))
 AND (actor IS NULL OR list_contains(string_split(lower(cast_names), '|'), lower(actor)))
 AND (director_text IS NULL OR contains(lower(director), lower(director_text)))
 AND (min_votes IS NULL OR vote_count >= min_votes)
QUALIFY place <= 10
