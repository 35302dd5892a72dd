-- Ten newest articles per response by leniently read publish time; unreadable times last.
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
SELECT response_id, position, CAST(rank AS INTEGER) AS rank, title, published_raw FROM (
  SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY pt DESC NULLS LAST, position) AS rank
  FROM (SELECT *, CASE WHEN regexp_matches(published_raw, '^(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$')
            THEN try_cast(printf('%04d-%02d-%02d %02d:%02d:%02d',
                   CAST(regexp_extract(published_raw, '^(\d{4})', 1) AS INTEGER),
                   CAST(regexp_extract(published_raw, '^\d{4}-(\d{1,2})', 1) AS INTEGER),
                   CAST(regexp_extract(published_raw, '^\d{4}-\d{1,2}-(\d{1,2})', 1) AS INTEGER),
                   CAST(regexp_extract(published_raw, 'T(\d{1,2})', 1) AS INTEGER),
                   CAST(regexp_extract(published_raw, 'T\d{1,2}:(\d{1,2})', 1) AS INTEGER),
                   CAST(regexp_extract(published_raw, 'T\d{1,2}:\d{1,2}:(\d{1,2})', 1) AS INTEGER))
                 || regexp_extract(published_raw, 'T\d{1,2}:\d{1,2}:\d{1,2}(\.\d+)', 1) AS TIMESTAMP) END AS pt FROM articles))
WHERE rank <= 10
