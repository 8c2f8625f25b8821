SELECT status, count(*) AS n_ids FROM ({{bronze_landing}}) GROUP BY status
