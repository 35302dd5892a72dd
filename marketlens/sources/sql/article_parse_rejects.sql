-- Responses without a readable articles array, with the reason and top-level status.
SELECT response_id, fetched_at,
       CASE WHEN body IS NULL THEN 'null_body' WHEN NOT json_valid(body) THEN 'bad_json' ELSE 'no_articles' END AS reason,
       CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_extract_string(body, '$.status') END AS status
FROM article_responses
WHERE body IS NULL OR NOT json_valid(body) OR coalesce(json_type(body, '$.articles'), '') <> 'ARRAY'
