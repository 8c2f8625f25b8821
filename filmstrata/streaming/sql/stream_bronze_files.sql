SELECT make_timestamp(epoch_us(modified_at))::DATE AS landing_date,
       count(*) FILTER (readable) AS n_loaded,
       count(*) FILTER (NOT readable) AS n_quarantined,
       count(*) FILTER (verdict = 'no_credits') AS n_without_credits
FROM ({{file_verdicts}})
WHERE verdict <> 'hidden'
GROUP BY landing_date
