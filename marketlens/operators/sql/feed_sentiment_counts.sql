-- Exact label counts over the ten latest stored articles.
SELECT count(*) FILTER (WHERE sentiment = 'POSITIVE') AS positive,
       count(*) FILTER (WHERE sentiment = 'NEGATIVE') AS negative,
       count(*) FILTER (WHERE sentiment = 'NEUTRAL') AS neutral
FROM (SELECT * FROM news_log ORDER BY created_at DESC, id DESC LIMIT 10)
