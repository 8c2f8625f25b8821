WITH uses AS (
    SELECT DISTINCT * FROM ({{listed_names}}) WHERE trim(name, ' ') <> ''
    UNION ALL
    SELECT id, attribute, name
    FROM movies UNPIVOT (name FOR attribute IN (director, belongs_to_collection))
), spellings AS (
    SELECT attribute, name AS spelling, count(*) AS n_movies FROM uses GROUP BY ALL
)
SELECT attribute, spelling,
       first(spelling) OVER (alike ORDER BY n_movies DESC, spelling) AS usual_spelling, n_movies
FROM spellings
WINDOW alike AS (PARTITION BY attribute, lower(trim(spelling, ' ')))
QUALIFY count(*) OVER alike >= 2
