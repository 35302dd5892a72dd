-- Newest hourly bar per token from ticks, with band position and volatility state.
WITH bars AS (
  SELECT split_part(ticker, '-', 1) AS token, date_trunc('hour', ts) AS ts,
         last(price ORDER BY ts, tick_id) AS close, coalesce(sum(size), 0.0) AS volume
  FROM (SELECT DISTINCT * FROM ticks WHERE price IS NOT NULL AND price::VARCHAR NOT IN ('nan', '-nan'))
  GROUP BY 1, 2
), m AS (
  SELECT token, ts, close,
         close / nullif(lag(close, 1) OVER w, 0) - 1 AS return_1,
         close / nullif(lag(close, 12) OVER w, 0) - 1 AS return_12,
         CASE WHEN count(close) OVER w12 = 12 THEN avg(close) OVER w12 END AS ma,
         CASE WHEN count(close) OVER w12 = 12 THEN stddev_samp(close) OVER w12 END AS std
  FROM bars
  WINDOW w AS (PARTITION BY token ORDER BY ts), w12 AS (PARTITION BY token ORDER BY ts ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
), b AS (
  SELECT *, (close - (ma - 2 * std)) / (4 * std + 1e-9) AS bb_position, (4 * std) / (ma + 1e-9) AS bb_bandwidth FROM m
), f AS (
  SELECT *, CASE WHEN count(bb_bandwidth) OVER w24 = 24 THEN bb_bandwidth / (avg(bb_bandwidth) OVER w24 + 1e-9) END AS volatility_regime
  FROM b WINDOW w24 AS (PARTITION BY token ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
)
SELECT token, ts, close, bb_position, bb_bandwidth, volatility_regime, volatility_regime > 1 AS elevated
FROM (SELECT *, row_number() OVER (PARTITION BY token ORDER BY ts DESC) AS rn FROM f) WHERE rn = 1
