-- The films of the ten published lists, each with its list, place and ranked value.
WITH entries AS (
    SELECT *, unnest([
        {kpi: 'top_revenue', metric_value: revenue_musd, sign: -1, length: 20},
        {kpi: 'top_budget', metric_value: budget_musd, sign: -1, length: 20},
        {kpi: 'top_profit', metric_value: profit_musd, sign: -1, length: 3},
        {kpi: 'low_profit', metric_value: profit_musd, sign: 1, length: 1},
        {kpi: 'top_roi', metric_value: if(budget_musd >= 10, roi, NULL), sign: -1, length: 3},
        {kpi: 'low_roi', metric_value: if(budget_musd >= 10, roi, NULL), sign: 1, length: 1},
        {kpi: 'votes', metric_value: vote_count::DOUBLE, sign: -1, length: 5},
        {kpi: 'top_rates', metric_value: if(vote_count >= 10, vote_average, NULL), sign: -1,
         length: 10},
        {kpi: 'least_rated_movie', metric_value: if(vote_count >= 10, vote_average, NULL), sign: 1,
         length: 1},
        {kpi: 'popularity', metric_value: popularity, sign: -1, length: 5}
    ], recursive := true)
    FROM ({{measured_films}})
)
SELECT *, row_number() OVER (PARTITION BY kpi ORDER BY sign * metric_value, id)::INT AS place
FROM entries
WHERE metric_value IS NOT NULL
QUALIFY place <= length
