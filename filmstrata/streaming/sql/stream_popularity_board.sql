SELECT row_number() OVER (ORDER BY popularity DESC, id)::INT AS place,
       id, title, popularity, fetched_at
FROM ({{deciding_bundles}})
WHERE complete AND released AND popularity IS NOT NULL
QUALIFY place <= 5
