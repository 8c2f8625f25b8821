SELECT release_year, token AS genre,
       row_number() OVER (PARTITION BY release_year, token ORDER BY revenue_musd DESC, id)::INT
           AS place,
       id, title, revenue_musd
FROM (SELECT DISTINCT * FROM ({{listed_tokens}}) WHERE attribute = 'genres')
JOIN ({{measured_films}}) USING (id)
WHERE trim(token, ' ') <> '' AND release_year IS NOT NULL AND revenue_musd IS NOT NULL
QUALIFY place <= 3
