-- Each film with revenue, the quartiles of its group, and its side if it lies beyond a fence.
WITH earners AS (SELECT * FROM ({{measured_films}}) WHERE revenue_musd IS NOT NULL),
boxes AS (
    SELECT is_franchise, quantile_cont(revenue_musd, 0.25) AS q1,
           quantile_cont(revenue_musd, 0.5) AS median_revenue,
           quantile_cont(revenue_musd, 0.75) AS q3
    FROM earners GROUP BY is_franchise
)
SELECT *, CASE WHEN revenue_musd < q1 - 1.5 * (q3 - q1) THEN 'low'
               WHEN revenue_musd > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
FROM earners JOIN boxes USING (is_franchise)
