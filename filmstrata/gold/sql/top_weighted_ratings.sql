WITH rated AS (
    SELECT id, title, vote_average, vote_count,
           sum(vote_count * vote_average) OVER () / sum(vote_count) OVER () AS mean_vote,
           (vote_count * vote_average + 100 * mean_vote) / (vote_count + 100) AS weighted_rating
    FROM movies
    WHERE vote_count > 0 AND vote_average IS NOT NULL
)
SELECT row_number() OVER (ORDER BY weighted_rating DESC, id)::INT AS place, * EXCLUDE (mean_vote)
FROM rated
QUALIFY place <= 10
