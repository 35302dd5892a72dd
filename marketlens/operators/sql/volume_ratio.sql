-- Volume over its 12-row mean, NULL unless all twelve volumes are present.
WITH clean AS (
  SELECT token, ts, open, high, low, close,
         CASE WHEN volume::VARCHAR IN ('nan', '-nan') THEN NULL ELSE volume END AS volume
  FROM (SELECT *, row_number() OVER (
            PARTITION BY token, ts
            ORDER BY load_id DESC, (close IS NOT NULL) DESC, close DESC, (volume IS NOT NULL) DESC, volume DESC,
            (open IS NOT NULL) DESC, open DESC, (high IS NOT NULL) DESC, high DESC, (low IS NOT NULL) DESC, low DESC) AS rn
        FROM bar_history)
  WHERE rn = 1 AND close IS NOT NULL AND close::VARCHAR NOT IN ('nan', '-nan')
)
SELECT token, ts, volume,
       CASE WHEN count(volume) OVER w = 12 THEN volume / (avg(volume) OVER w + 1e-9) END AS volume_ratio
FROM clean
WINDOW w AS (PARTITION BY token ORDER BY ts ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
