SELECT verdict, count(*) AS n_files,
       count(*) FILTER (ends_with(file_name, '.json')) AS n_json_files,
       sum(strlen(body))::BIGINT AS n_bytes
FROM ({{file_verdicts}})
GROUP BY verdict
