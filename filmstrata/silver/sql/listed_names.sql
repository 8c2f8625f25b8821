-- Every piece of the five joined lists, empty and repeated ones too.
SELECT id, attribute, unnest(string_split(joined, '|')) AS name
FROM movies UNPIVOT (joined FOR attribute IN (
    genres, spoken_languages, production_countries, production_companies, cast_names
))
