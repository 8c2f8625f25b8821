-- Credits answers that succeeded and hold a JSON object, each once.
SELECT DISTINCT fetch_id, received_at, body
FROM credit_responses
WHERE http_status < 400 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
