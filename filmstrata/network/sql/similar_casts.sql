WITH roles AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS size FROM ({{film_roles}}) QUALIFY size >= 5
)
SELECT a.id AS id_a, b.id AS id_b, count(*)::INT AS n_shared,
       n_shared / (a.size + b.size - n_shared) AS similarity
FROM roles a JOIN roles b ON a.actor = b.actor AND a.id < b.id
GROUP BY a.id, b.id, a.size, b.size
HAVING similarity >= 0.5
