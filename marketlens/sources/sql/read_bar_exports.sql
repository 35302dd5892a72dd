-- Export lines mapped through each line's own header and parsed strictly.
WITH f AS (
  SELECT file_name, exported_at, line_no,
         regexp_extract(file_name, '([^/]+)_1h\.csv$', 1) AS token,
         list_transform(string_split(header, ','), lambda x: trim(x)) AS h,
         [c1, c2, c3, c4, c5, c6] AS v
  FROM bar_exports
), named AS (
  SELECT *,
         v[coalesce(nullif(list_position(h, 'Datetime'), 0), nullif(list_position(h, 'Date'), 0))] AS raw_time,
         v[nullif(list_position(h, 'Open'), 0)] AS raw_open,
         v[nullif(list_position(h, 'High'), 0)] AS raw_high,
         v[nullif(list_position(h, 'Low'), 0)] AS raw_low,
         v[nullif(list_position(h, 'Close'), 0)] AS raw_close,
         v[nullif(list_position(h, 'Volume'), 0)] AS raw_volume
  FROM f
)
SELECT token,
       CASE WHEN regexp_matches(raw_time, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$')
            THEN try_cast(regexp_extract(raw_time, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
                          regexp_extract(raw_time, '^\d{4}-\d{2}-\d{2}[ T](\d{2}:\d{2}:\d{2})', 1) AS TIMESTAMP) END AS ts,
       CASE WHEN regexp_matches(raw_open, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN try_cast(trim(raw_open) AS DOUBLE) END AS open,
       CASE WHEN regexp_matches(raw_high, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN try_cast(trim(raw_high) AS DOUBLE) END AS high,
       CASE WHEN regexp_matches(raw_low, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN try_cast(trim(raw_low) AS DOUBLE) END AS low,
       CASE WHEN regexp_matches(raw_close, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN try_cast(trim(raw_close) AS DOUBLE) END AS close,
       CASE WHEN regexp_matches(raw_volume, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN try_cast(trim(raw_volume) AS DOUBLE) END AS volume,
       exported_at, file_name, line_no
FROM named
