-- English articles with a whole-word topic term and a crypto term in title or description.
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
SELECT *, concat_ws(',', CASE WHEN (regexp_matches(coalesce(title, ''), '(^|[^\p{L}\p{N}])(war|conflict|military|sanction|geopolitical crisis|oil prices|crude)([^\p{L}\p{N}]|$)', 'i') OR regexp_matches(coalesce(description, ''), '(^|[^\p{L}\p{N}])(war|conflict|military|sanction|geopolitical crisis|oil prices|crude)([^\p{L}\p{N}]|$)', 'i')) THEN 'geopolitics' END,
                        CASE WHEN (regexp_matches(coalesce(title, ''), '(^|[^\p{L}\p{N}])(fed rate|interest rate|inflation|recession|FOMC|central bank|liquidity crunch|brent)([^\p{L}\p{N}]|$)', 'i') OR regexp_matches(coalesce(description, ''), '(^|[^\p{L}\p{N}])(fed rate|interest rate|inflation|recession|FOMC|central bank|liquidity crunch|brent)([^\p{L}\p{N}]|$)', 'i')) THEN 'macro' END,
                        CASE WHEN (regexp_matches(coalesce(title, ''), '(^|[^\p{L}\p{N}])(SEC|CFTC|regulation|subprime|ETF|wall street|banking)([^\p{L}\p{N}]|$)', 'i') OR regexp_matches(coalesce(description, ''), '(^|[^\p{L}\p{N}])(SEC|CFTC|regulation|subprime|ETF|wall street|banking)([^\p{L}\p{N}]|$)', 'i')) THEN 'regulation' END) AS cluster
  FROM articles
  WHERE lang = 'en' AND ((regexp_matches(coalesce(title, ''), '(^|[^\p{L}\p{N}])(war|conflict|military|sanction|geopolitical crisis|oil prices|crude)([^\p{L}\p{N}]|$)', 'i') OR regexp_matches(coalesce(description, ''), '(^|[^\p{L}\p{N}])(war|conflict|military|sanction|geopolitical crisis|oil prices|crude)([^\p{L}\p{N}]|$)', 'i')) OR (regexp_matches(coalesce(title, ''), '(^|[^\p{L}\p{N}])(fed rate|interest rate|inflation|recession|FOMC|central bank|liquidity crunch|brent)([^\p{L}\p{N}]|$)', 'i') OR regexp_matches(coalesce(description, ''), '(^|[^\p{L}\p{N}])(fed rate|interest rate|inflation|recession|FOMC|central bank|liquidity crunch|brent)([^\p{L}\p{N}]|$)', 'i')) OR (regexp_matches(coalesce(title, ''), '(^|[^\p{L}\p{N}])(SEC|CFTC|regulation|subprime|ETF|wall street|banking)([^\p{L}\p{N}]|$)', 'i') OR regexp_matches(coalesce(description, ''), '(^|[^\p{L}\p{N}])(SEC|CFTC|regulation|subprime|ETF|wall street|banking)([^\p{L}\p{N}]|$)', 'i'))) AND (regexp_matches(coalesce(title, ''), '(^|[^\p{L}\p{N}])(crypto|bitcoin|ethereum|btc|eth)([^\p{L}\p{N}]|$)', 'i') OR regexp_matches(coalesce(description, ''), '(^|[^\p{L}\p{N}])(crypto|bitcoin|ethereum|btc|eth)([^\p{L}\p{N}]|$)', 'i'))
