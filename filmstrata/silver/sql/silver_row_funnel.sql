WITH all_rows AS ({{cleaned_bundles}}), newest AS ({{deciding_bundles}})
SELECT 1 AS stage_no, 'bronze' AS stage, count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM all_rows
UNION ALL SELECT 2, 'identified', count(*), count(DISTINCT id) FROM all_rows WHERE identified
UNION ALL SELECT 3, 'deduplicated', count(*), count(DISTINCT id) FROM newest
UNION ALL SELECT 4, 'complete', count(*), count(DISTINCT id) FROM newest WHERE complete
UNION ALL SELECT 5, 'released', count(*), count(DISTINCT id) FROM newest WHERE complete AND released
