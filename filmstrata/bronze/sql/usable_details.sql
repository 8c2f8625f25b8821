-- Details answers that succeeded and hold a non-empty JSON object, each once.
SELECT DISTINCT fetch_id, movie_id, received_at, body
FROM detail_responses
WHERE http_status < 400
  AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND len(json_keys(body)) > 0 END
