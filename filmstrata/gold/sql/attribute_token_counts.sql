SELECT attribute,
       row_number() OVER (PARTITION BY attribute ORDER BY count(*) DESC, token)::INT AS place,
       token, count(*) AS n_uses
FROM ({{listed_tokens}})
GROUP BY attribute, token
QUALIFY place <= if(attribute IN ('genres', 'production_companies'), 10, 20)
