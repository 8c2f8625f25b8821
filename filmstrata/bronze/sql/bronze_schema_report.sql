WITH readable AS MATERIALIZED (SELECT file_name, body FROM ({{file_verdicts}}) WHERE readable),
members AS (
    SELECT e.key AS field_name,
           CASE WHEN e.type = 'VARCHAR' THEN 'string'
                WHEN e.type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(e.type)
                ELSE 'number' END AS json_type
    FROM readable, json_each(body, '$.movie') e
    QUALIFY row_number() OVER (PARTITION BY file_name, e.key ORDER BY e.id DESC) = 1
)
SELECT field_name, json_type, count(*) AS n_files,
       ((SELECT count(*) FROM readable) - sum(count(*)) OVER (PARTITION BY field_name))::BIGINT
           AS n_absent
FROM members
GROUP BY field_name, json_type
