-- One clean bar per (token, ts): latest load wins, then the larger close (NaN highest),
-- then the larger volume (NULL lowest); a kept NULL/NaN close drops the key.
-- NaN is tested through its text: DuckDB's isnan can miss it under scan pushdown.
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY token, ts
      ORDER BY load_id DESC, (close IS NOT NULL) DESC, close DESC, (volume IS NOT NULL) DESC, volume DESC,
            (open IS NOT NULL) DESC, open DESC, (high IS NOT NULL) DESC, high DESC, (low IS NOT NULL) DESC, low DESC) AS rn
  FROM bar_history
)
SELECT token, ts, open, high, low, close,
       CASE WHEN volume::VARCHAR IN ('nan', '-nan') THEN NULL ELSE volume END AS volume
FROM ranked
WHERE rn = 1 AND close IS NOT NULL AND close::VARCHAR NOT IN ('nan', '-nan')
