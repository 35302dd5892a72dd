-- Ten latest stored articles (created_at, then id), numbered, with display label and colour.
SELECT CAST(rank AS INTEGER) AS rank, id, source_name, title, substr(title, 1, 55) || '...' AS short_title,
       description, url, published_at, sentiment,
       CASE WHEN sentiment = 'POSITIVE' THEN 'POSITIVE' WHEN sentiment = 'NEGATIVE' THEN 'NEGATIVE' ELSE 'NEUTRAL' END AS label,
       CASE WHEN sentiment = 'POSITIVE' THEN 'green' WHEN sentiment = 'NEGATIVE' THEN 'red' ELSE 'gray' END AS color,
       created_at
FROM (SELECT *, row_number() OVER (ORDER BY created_at DESC, id DESC) AS rank FROM news_log)
WHERE rank <= 10
