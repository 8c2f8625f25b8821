SELECT *, CASE WHEN id IN (SELECT id FROM movies) THEN 'updated' ELSE 'inserted' END AS action
FROM ({{silver_build}})
UNION ALL
SELECT *, 'kept' FROM movies WHERE id NOT IN (SELECT id FROM ({{deciding_bundles}}))
