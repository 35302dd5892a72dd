-- Label counts per token and negatives/positives.
WITH clean AS (
  SELECT token, ts, open, high, low, close,
         CASE WHEN volume::VARCHAR IN ('nan', '-nan') THEN NULL ELSE volume END AS volume
  FROM (SELECT *, row_number() OVER (
            PARTITION BY token, ts
            ORDER BY load_id DESC, (close IS NOT NULL) DESC, close DESC, (volume IS NOT NULL) DESC, volume DESC,
            (open IS NOT NULL) DESC, open DESC, (high IS NOT NULL) DESC, high DESC, (low IS NOT NULL) DESC, low DESC) AS rn
        FROM bar_history)
  WHERE rn = 1 AND close IS NOT NULL AND close::VARCHAR NOT IN ('nan', '-nan')
), a AS (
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
         CASE WHEN n.n_ts IS NULL THEN p.p_ts WHEN p.p_ts IS NULL THEN n.n_ts
              WHEN p.ts - p.p_ts <= n.n_ts - p.ts THEN p.p_ts ELSE n.n_ts END AS anchor_ts
  FROM prev p JOIN nxt n ON p.token = n.token AND p.ts = n.ts
), m AS (
  SELECT c.token, c.ts, c.close, c.volume, a.anchor_vol_1, a.anchor_vol_3,
         c.close / nullif(lag(c.close, 1) OVER w, 0) - 1 AS return_1,
         c.close / nullif(lag(c.close, 3) OVER w, 0) - 1 AS return_3,
         c.close / nullif(lag(c.close, 12) OVER w, 0) - 1 AS return_12,
         CASE WHEN count(c.close) OVER w12 = 12 THEN avg(c.close) OVER w12 END AS ma,
         CASE WHEN count(c.close) OVER w12 = 12 THEN stddev_samp(c.close) OVER w12 END AS std,
         CASE WHEN count(c.volume) OVER w12 = 12 THEN c.volume / (avg(c.volume) OVER w12 + 1e-9) END AS volume_ratio,
         list_reduce(list(c.close) OVER (PARTITION BY c.token ORDER BY c.ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                     lambda e, x: e + (2.0 / 51.0) * (x - e)) AS ema
  FROM clean c JOIN pick USING (token, ts) LEFT JOIN a ON pick.anchor_ts = a.anchor_ts
  WINDOW w AS (PARTITION BY c.token ORDER BY c.ts),
         w12 AS (PARTITION BY c.token ORDER BY c.ts ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
), b AS (
  SELECT *, (close - (ma - 2 * std)) / (4 * std + 1e-9) AS bb_position, (4 * std) / (ma + 1e-9) AS bb_bandwidth,
         CAST(CASE WHEN close > ema THEN 1 ELSE 0 END AS INTEGER) AS trend
  FROM m
), f AS (
  SELECT *, CASE WHEN count(bb_bandwidth) OVER w24 = 24 THEN bb_bandwidth / (avg(bb_bandwidth) OVER w24 + 1e-9) END AS volatility_regime
  FROM b WINDOW w24 AS (PARTITION BY token ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
)
, lab AS (
  SELECT f.*, CAST(CASE WHEN abs(lead(close, 3) OVER (PARTITION BY f.token ORDER BY ts) - close) / nullif(close, 0)
                             >= coalesce(p.label_move, 0.018) THEN 1 ELSE 0 END AS INTEGER) AS label
  FROM f LEFT JOIN token_params p ON f.token = p.token
), lagged AS (
  SELECT token, ts, close, label,
         lag(return_1) OVER w AS return_1, lag(return_3) OVER w AS return_3, lag(return_12) OVER w AS return_12,
         lag(bb_position) OVER w AS bb_position, lag(volume_ratio) OVER w AS volume_ratio,
         lag(anchor_vol_1) OVER w AS anchor_vol_1, lag(anchor_vol_3) OVER w AS anchor_vol_3,
         lag(trend) OVER w AS trend, lag(volatility_regime) OVER w AS volatility_regime
  FROM lab WINDOW w AS (PARTITION BY token ORDER BY ts)
), training AS (
  SELECT token, ts, close, return_1, return_3, return_12, bb_position, volume_ratio, anchor_vol_1, anchor_vol_3,
         trend, volatility_regime, label
  FROM lagged
  WHERE return_1 IS NOT NULL AND return_3 IS NOT NULL AND return_12 IS NOT NULL AND bb_position IS NOT NULL
    AND volume_ratio IS NOT NULL AND anchor_vol_1 IS NOT NULL AND anchor_vol_3 IS NOT NULL AND trend IS NOT NULL
    AND volatility_regime IS NOT NULL
)
SELECT token, count(*) FILTER (WHERE label = 0) AS negatives, count(*) FILTER (WHERE label = 1) AS positives,
       CAST(count(*) FILTER (WHERE label = 0) AS DOUBLE) / nullif(count(*) FILTER (WHERE label = 1), 0) AS ratio
FROM training GROUP BY token
