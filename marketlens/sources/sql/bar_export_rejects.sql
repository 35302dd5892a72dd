-- Export lines whose time or close does not parse, with the raw texts.
WITH f AS (
  SELECT file_name, line_no,
         regexp_extract(file_name, '([^/]+)_1h\.csv$', 1) AS token,
         list_transform(string_split(header, ','), lambda x: trim(x)) AS h,
         [c1, c2, c3, c4, c5, c6] AS v
  FROM bar_exports
), named AS (
  SELECT *,
         v[coalesce(nullif(list_position(h, 'Datetime'), 0), nullif(list_position(h, 'Date'), 0))] AS raw_time,
         v[nullif(list_position(h, 'Close'), 0)] AS raw_close
  FROM f
), parsed AS (
  SELECT *,
         CASE WHEN regexp_matches(raw_time, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$')
              THEN try_cast(regexp_extract(raw_time, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
                            regexp_extract(raw_time, '^\d{4}-\d{2}-\d{2}[ T](\d{2}:\d{2}:\d{2})', 1) AS TIMESTAMP) END AS ts,
         CASE WHEN regexp_matches(raw_close, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN try_cast(trim(raw_close) AS DOUBLE) END AS close
  FROM named
)
SELECT file_name, line_no, token, CASE WHEN ts IS NULL THEN 'bad_time' ELSE 'bad_close' END AS reason,
       raw_time, raw_close
FROM parsed WHERE ts IS NULL OR close IS NULL
