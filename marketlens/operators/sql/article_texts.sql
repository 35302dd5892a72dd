-- title. description, or the title alone when the description is NULL or empty.
WITH parsed AS (
  SELECT response_id, fetched_at, lang,
         json_transform(body, '{"articles":[{"publishedAt":"VARCHAR","source":{"name":"VARCHAR"},"title":"VARCHAR","description":"VARCHAR","url":"VARCHAR"}]}') AS j
  FROM article_responses
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body, '$.articles') = 'ARRAY'
), articles AS (
  SELECT response_id, CAST(pos - 1 AS INTEGER) AS position, fetched_at, lang,
         j.articles[pos].publishedAt AS published_raw, j.articles[pos].source.name AS source_name,
         j.articles[pos].title AS title, j.articles[pos].description AS description, j.articles[pos].url AS url
  FROM (SELECT *, generate_subscripts(j.articles, 1) AS pos FROM parsed)
)
SELECT response_id, position,
       CASE WHEN description IS NULL OR description = '' THEN title ELSE title || '. ' || description END AS text
FROM articles WHERE title IS NOT NULL
