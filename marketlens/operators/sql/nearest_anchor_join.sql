-- Nearest BTC row in time for every clean bar; the earlier row wins a tie.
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
, a AS (
  SELECT ts AS anchor_ts,
         abs(close / nullif(lag(close, 1) OVER (ORDER BY ts), 0) - 1) AS anchor_vol_1,
         abs(close / nullif(lag(close, 3) OVER (ORDER BY ts), 0) - 1) AS anchor_vol_3
  FROM clean WHERE token = 'BTC'
), prev AS (
  SELECT c.token, c.ts, a.anchor_ts AS p_ts FROM clean c ASOF LEFT JOIN a ON c.ts >= a.anchor_ts
), nxt AS (
  SELECT c.token, c.ts, a.anchor_ts AS n_ts FROM clean c ASOF LEFT JOIN a ON c.ts <= a.anchor_ts
), pick AS (
  SELECT p.token, p.ts,
         CASE WHEN n.n_ts IS NULL THEN p.p_ts
              WHEN p.p_ts IS NULL THEN n.n_ts
              WHEN p.ts - p.p_ts <= n.n_ts - p.ts THEN p.p_ts
              ELSE n.n_ts END AS anchor_ts
  FROM prev p JOIN nxt n ON p.token = n.token AND p.ts = n.ts
)
SELECT pick.token, pick.ts, pick.anchor_ts, a.anchor_vol_1, a.anchor_vol_3
FROM pick LEFT JOIN a ON pick.anchor_ts = a.anchor_ts
