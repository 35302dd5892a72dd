-- Absolute 1- and 3-row returns of the BTC clean series.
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
SELECT ts,
       abs(close / nullif(lag(close, 1) OVER w, 0) - 1) AS anchor_vol_1,
       abs(close / nullif(lag(close, 3) OVER w, 0) - 1) AS anchor_vol_3
FROM clean WHERE token = 'BTC'
WINDOW w AS (ORDER BY ts)
