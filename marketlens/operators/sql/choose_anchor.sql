WITH bars AS (
  WITH clean AS (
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
  ), kept AS (
    SELECT * FROM clean WHERE ts = date_trunc('hour', ts)
  ), live AS (
    -- Hourly OHLCV per token from distinct ticks with a usable price.
    WITH t AS (
      SELECT DISTINCT * FROM ticks WHERE price IS NOT NULL AND price::VARCHAR NOT IN ('nan', '-nan')
    )
    SELECT split_part(ticker, '-', 1) AS token, date_trunc('hour', ts) AS ts,
           first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
           last(price ORDER BY ts, tick_id) AS close, coalesce(sum(size), 0.0) AS volume, count(*) AS n_ticks
    FROM t GROUP BY 1, 2
  ), store AS (
    SELECT token, ts, open, high, low, close, volume, 'stored' AS source FROM kept
    UNION ALL
    SELECT token, ts, open, high, low, close, volume, 'ticks' AS source FROM live
    WHERE NOT EXISTS (SELECT 1 FROM kept WHERE kept.token = live.token AND kept.ts = live.ts)
  )
  SELECT * FROM store
), priced AS (
  SELECT token, ts, close FROM bars WHERE close > 0 AND isfinite(close)
), volatility AS (
  SELECT b.token, b.ts, abs(b.close / a.close - 1) AS v
  FROM priced a JOIN priced b ON a.token = b.token AND b.ts = a.ts + INTERVAL 1 HOUR
), coming AS (
  SELECT a.token, a.ts, abs(b.close / a.close - 1) AS m
  FROM priced a JOIN priced b ON a.token = b.token AND b.ts = a.ts + INTERVAL 3 HOUR
), pairs AS (
  SELECT v.token, c.token AS other, corr(v, m) AS r
  FROM volatility v JOIN coming c ON v.ts = c.ts AND v.token <> c.token
  GROUP BY 1, 2 HAVING count(*) >= 100 AND max(v) > min(v) AND max(m) > min(m)
)
SELECT token, count(*) AS n_tokens, avg(r) AS mean_correlation,
       row_number() OVER (ORDER BY avg(r) DESC, token) AS place
FROM pairs GROUP BY token
