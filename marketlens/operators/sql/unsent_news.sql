-- The latest article unless its exact title was already sent as a news alert.
SELECT * FROM (
  SELECT id, source_name, title, url, published_at, coalesce(nullif(sentiment, ''), 'NEUTRAL') AS sentiment, created_at
  FROM news_log ORDER BY id DESC LIMIT 1)
WHERE title NOT IN (SELECT alert_key FROM alert_outbox WHERE kind = 'news')
