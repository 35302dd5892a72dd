-- Hourly OHLCV per token from distinct ticks with a usable price.
WITH t AS (
  SELECT DISTINCT * FROM ticks WHERE price IS NOT NULL AND price::VARCHAR NOT IN ('nan', '-nan')
)
SELECT split_part(ticker, '-', 1) AS token, date_trunc('hour', ts) AS ts,
       first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, tick_id) AS close, coalesce(sum(size), 0.0) AS volume, count(*) AS n_ticks
FROM t GROUP BY 1, 2
