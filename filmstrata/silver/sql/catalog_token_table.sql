WITH lists AS (
    UNPIVOT movies
    ON genres, spoken_languages, production_countries, production_companies, cast_names
    INTO NAME attribute VALUE joined
), tokens AS (
    SELECT id, attribute, generate_subscripts(string_split(joined, '|'), 1)::INT AS token_no,
           unnest(string_split(joined, '|')) AS token
    FROM lists WHERE trim(joined, ' ') <> ''
)
SELECT *, lower(token) AS token_key FROM tokens
