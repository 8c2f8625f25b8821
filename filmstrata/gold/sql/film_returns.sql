SELECT *, revenue_musd / budget_musd AS roi,
       (revenue_musd < budget_musd)::INT AS is_loss,
       (revenue_musd >= 5 * budget_musd)::INT AS is_hit
FROM movies
WHERE budget_musd > 0 AND revenue_musd IS NOT NULL
