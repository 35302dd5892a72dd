-- Twelve-row bands over the clean series, NULL until twelve rows exist.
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
, m AS (
  SELECT token, ts, close,
         CASE WHEN count(close) OVER w = 12 THEN avg(close) OVER w END AS ma,
         CASE WHEN count(close) OVER w = 12 THEN stddev_samp(close) OVER w END AS std
  FROM clean
  WINDOW w AS (PARTITION BY token ORDER BY ts ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
)
SELECT token, ts, close, ma, std, ma + 2 * std AS bb_upper, ma - 2 * std AS bb_lower,
       (close - (ma - 2 * std)) / ((ma + 2 * std) - (ma - 2 * std) + 1e-9) AS bb_position,
       ((ma + 2 * std) - (ma - 2 * std)) / (ma + 1e-9) AS bb_bandwidth
FROM m
