SELECT row_number() OVER (ORDER BY profit_musd DESC NULLS LAST, id)::INT AS place,
       id, title, profit_musd
FROM ({{measured_films}})
QUALIFY place <= 10
