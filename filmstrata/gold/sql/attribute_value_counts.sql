WITH counts AS (
    SELECT attribute, attr_value, count(*) AS n_movies
    FROM movies UNPIVOT INCLUDE NULLS (attr_value FOR attribute IN (
        belongs_to_collection, genres, spoken_languages, production_countries, production_companies
    ))
    GROUP BY ALL
)
SELECT attribute,
       row_number() OVER (PARTITION BY attribute
                          ORDER BY n_movies DESC, attr_value NULLS FIRST)::INT
           AS place,
       attr_value, n_movies
FROM counts
QUALIFY place <= 20
