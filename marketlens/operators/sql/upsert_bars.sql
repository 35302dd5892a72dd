-- Stored rows and parsed export rows merged by (token, ts); the later arrival wins whole.
WITH f AS (
  SELECT file_name, exported_at, line_no,
         regexp_extract(file_name, '([^/]+)_1h\.csv$', 1) AS token,
         list_transform(string_split(header, ','), lambda x: trim(x)) AS h,
         [c1, c2, c3, c4, c5, c6] AS v
  FROM bar_exports
), named AS (
  SELECT *,
         v[coalesce(nullif(list_position(h, 'Datetime'), 0), nullif(list_position(h, 'Date'), 0))] AS raw_time,
         v[nullif(list_position(h, 'Open'), 0)] AS raw_open, v[nullif(list_position(h, 'High'), 0)] AS raw_high,
         v[nullif(list_position(h, 'Low'), 0)] AS raw_low, v[nullif(list_position(h, 'Close'), 0)] AS raw_close,
         v[nullif(list_position(h, 'Volume'), 0)] AS raw_volume
  FROM f
), ex AS (
  SELECT token,
         CASE WHEN regexp_matches(raw_time, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$')
              THEN try_cast(regexp_extract(raw_time, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
                            regexp_extract(raw_time, '^\d{4}-\d{2}-\d{2}[ T](\d{2}:\d{2}:\d{2})', 1) AS TIMESTAMP) END AS ts,
         CASE WHEN regexp_matches(raw_open, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN try_cast(trim(raw_open) AS DOUBLE) END AS open,
         CASE WHEN regexp_matches(raw_high, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN try_cast(trim(raw_high) AS DOUBLE) END AS high,
         CASE WHEN regexp_matches(raw_low, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN try_cast(trim(raw_low) AS DOUBLE) END AS low,
         CASE WHEN regexp_matches(raw_close, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN try_cast(trim(raw_close) AS DOUBLE) END AS close,
         CASE WHEN regexp_matches(raw_volume, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN try_cast(trim(raw_volume) AS DOUBLE) END AS volume,
         exported_at, line_no
  FROM named
), allrows AS (
  SELECT token, ts, open, high, low, close, volume, 'store' AS source,
         0 AS src, TIMESTAMP '0001-01-01 00:00:00' AS exported_at, 0 AS line_no, load_id,
         (close IS NOT NULL) AS c_nn, close AS c, (volume IS NOT NULL) AS v_nn, volume AS vv,
         (open IS NOT NULL) AS o_nn, open AS oo, (high IS NOT NULL) AS h_nn, high AS hh, (low IS NOT NULL) AS l_nn, low AS ll
  FROM bar_history
  UNION ALL
  SELECT token, ts, open, high, low, close, volume, 'export', 1, exported_at, line_no, -1, true, 0.0, true, 0.0, true, 0.0, true, 0.0, true, 0.0
  FROM ex WHERE ts IS NOT NULL AND close IS NOT NULL
)
SELECT token, ts, open, high, low, close,
       CASE WHEN volume::VARCHAR IN ('nan', '-nan') THEN NULL ELSE volume END AS volume, source
FROM (SELECT *, row_number() OVER (PARTITION BY token, ts
          ORDER BY src DESC, exported_at DESC, line_no DESC, load_id DESC, c_nn DESC, c DESC, v_nn DESC, vv DESC,
          o_nn DESC, oo DESC, h_nn DESC, hh DESC, l_nn DESC, ll DESC) AS rn
      FROM allrows)
WHERE rn = 1
