-- Recursive EMA (alpha 2/51) seeded with the first close, folded over the whole prefix.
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
SELECT token, ts, close, ema, CAST(CASE WHEN close > ema THEN 1 ELSE 0 END AS INTEGER) AS trend
FROM (
  SELECT token, ts, close,
         list_reduce(list(close) OVER (PARTITION BY token ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                     lambda e, x: e + (2.0 / 51.0) * (x - e)) AS ema
  FROM clean)
