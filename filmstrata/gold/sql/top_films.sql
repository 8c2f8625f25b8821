SELECT row_number() OVER (ORDER BY revenue_musd DESC, id)::INT AS place,
       id, title, release_date, revenue_musd
FROM movies
WHERE revenue_musd IS NOT NULL
QUALIFY place <= 10
