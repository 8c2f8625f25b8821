WITH eligible AS (
    SELECT id, revenue_musd AS revenue, if(budget_musd >= 10, roi, NULL) AS roi,
           if(vote_count >= 10, vote_average, NULL) AS rating, popularity
    FROM ({{measured_films}})
)
SELECT id,
       if(revenue IS NULL, NULL, rank() OVER (ORDER BY revenue DESC NULLS LAST)) AS revenue_rank,
       if(roi IS NULL, NULL, rank() OVER (ORDER BY roi DESC NULLS LAST)) AS roi_rank,
       if(rating IS NULL, NULL, rank() OVER (ORDER BY rating DESC NULLS LAST)) AS rating_rank,
       if(popularity IS NULL, NULL, rank() OVER (ORDER BY popularity DESC NULLS LAST))
           AS popularity_rank
FROM eligible
