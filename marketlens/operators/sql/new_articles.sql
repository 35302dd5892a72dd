-- Ten newest topic articles per response with a present title, first arrival per title, not yet stored.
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
, topic AS (
  SELECT *, concat_ws(',', CASE WHEN (regexp_matches(coalesce(title, ''), '(^|[^\p{L}\p{N}])(war|conflict|military|sanction|geopolitical crisis|oil prices|crude)([^\p{L}\p{N}]|$)', 'i') OR regexp_matches(coalesce(description, ''), '(^|[^\p{L}\p{N}])(war|conflict|military|sanction|geopolitical crisis|oil prices|crude)([^\p{L}\p{N}]|$)', 'i')) THEN 'geopolitics' END,
                        CASE WHEN (regexp_matches(coalesce(title, ''), '(^|[^\p{L}\p{N}])(fed rate|interest rate|inflation|recession|FOMC|central bank|liquidity crunch|brent)([^\p{L}\p{N}]|$)', 'i') OR regexp_matches(coalesce(description, ''), '(^|[^\p{L}\p{N}])(fed rate|interest rate|inflation|recession|FOMC|central bank|liquidity crunch|brent)([^\p{L}\p{N}]|$)', 'i')) THEN 'macro' END,
                        CASE WHEN (regexp_matches(coalesce(title, ''), '(^|[^\p{L}\p{N}])(SEC|CFTC|regulation|subprime|ETF|wall street|banking)([^\p{L}\p{N}]|$)', 'i') OR regexp_matches(coalesce(description, ''), '(^|[^\p{L}\p{N}])(SEC|CFTC|regulation|subprime|ETF|wall street|banking)([^\p{L}\p{N}]|$)', 'i')) THEN 'regulation' END) AS cluster
  FROM articles
  WHERE lang = 'en' AND ((regexp_matches(coalesce(title, ''), '(^|[^\p{L}\p{N}])(war|conflict|military|sanction|geopolitical crisis|oil prices|crude)([^\p{L}\p{N}]|$)', 'i') OR regexp_matches(coalesce(description, ''), '(^|[^\p{L}\p{N}])(war|conflict|military|sanction|geopolitical crisis|oil prices|crude)([^\p{L}\p{N}]|$)', 'i')) OR (regexp_matches(coalesce(title, ''), '(^|[^\p{L}\p{N}])(fed rate|interest rate|inflation|recession|FOMC|central bank|liquidity crunch|brent)([^\p{L}\p{N}]|$)', 'i') OR regexp_matches(coalesce(description, ''), '(^|[^\p{L}\p{N}])(fed rate|interest rate|inflation|recession|FOMC|central bank|liquidity crunch|brent)([^\p{L}\p{N}]|$)', 'i')) OR (regexp_matches(coalesce(title, ''), '(^|[^\p{L}\p{N}])(SEC|CFTC|regulation|subprime|ETF|wall street|banking)([^\p{L}\p{N}]|$)', 'i') OR regexp_matches(coalesce(description, ''), '(^|[^\p{L}\p{N}])(SEC|CFTC|regulation|subprime|ETF|wall street|banking)([^\p{L}\p{N}]|$)', 'i'))) AND (regexp_matches(coalesce(title, ''), '(^|[^\p{L}\p{N}])(crypto|bitcoin|ethereum|btc|eth)([^\p{L}\p{N}]|$)', 'i') OR regexp_matches(coalesce(description, ''), '(^|[^\p{L}\p{N}])(crypto|bitcoin|ethereum|btc|eth)([^\p{L}\p{N}]|$)', 'i'))
), ranked AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY pt DESC NULLS LAST, position) AS rank
    FROM (SELECT *, CASE WHEN regexp_matches(published_raw, '^(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$')
            THEN try_cast(printf('%04d-%02d-%02d %02d:%02d:%02d',
                   CAST(regexp_extract(published_raw, '^(\d{4})', 1) AS INTEGER),
                   CAST(regexp_extract(published_raw, '^\d{4}-(\d{1,2})', 1) AS INTEGER),
                   CAST(regexp_extract(published_raw, '^\d{4}-\d{1,2}-(\d{1,2})', 1) AS INTEGER),
                   CAST(regexp_extract(published_raw, 'T(\d{1,2})', 1) AS INTEGER),
                   CAST(regexp_extract(published_raw, 'T\d{1,2}:(\d{1,2})', 1) AS INTEGER),
                   CAST(regexp_extract(published_raw, 'T\d{1,2}:\d{1,2}:(\d{1,2})', 1) AS INTEGER))
                 || regexp_extract(published_raw, 'T\d{1,2}:\d{1,2}:\d{1,2}(\.\d+)', 1) AS TIMESTAMP) END AS pt FROM topic))
  WHERE rank <= 10 AND title IS NOT NULL AND title <> '' AND NOT contains(title, '[Removed]')
), firsts AS (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY fetched_at, response_id, position) AS rn FROM ranked
)
SELECT title, response_id, position, fetched_at, lang, published_raw, source_name, description, url
FROM firsts WHERE rn = 1 AND title NOT IN (SELECT title FROM news_log WHERE title IS NOT NULL)
