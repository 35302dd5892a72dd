-- The stored article with the largest id; empty or missing sentiment shown as NEUTRAL.
SELECT id, source_name, title, url, published_at, coalesce(nullif(sentiment, ''), 'NEUTRAL') AS sentiment, created_at
FROM news_log ORDER BY id DESC LIMIT 1
