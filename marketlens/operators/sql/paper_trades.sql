WITH RECURSIVE outcomes AS (
  WITH trades AS (
    SELECT DISTINCT ON (tick_id) split_part(ticker, '-', 1) AS token, ts, tick_id, price
    FROM ticks WHERE price > 0 AND NOT isnan(price)
  ), signals AS (
    SELECT id, token, created_at, price,
           CASE WHEN NOT isnan(take_profit) THEN take_profit END AS take,
           CASE WHEN NOT isnan(stop_loss) THEN stop_loss END AS stop
    FROM signal_log WHERE signal_status = 'LONG'
  ), settled AS (
    SELECT s.id, min({'ts': t.ts, 'tick_id': t.tick_id, 'price': t.price}) AS x
    FROM signals s JOIN trades t ON t.token = s.token AND t.ts > s.created_at
     AND (t.price >= s.take OR t.price <= s.stop)
    GROUP BY s.id
  )
  SELECT s.id, s.token, s.created_at, s.price,
         CASE WHEN x.price <= stop THEN 'stop_loss' WHEN x.price IS NOT NULL THEN 'take_profit'
              WHEN take IS NULL AND stop IS NULL THEN 'no_levels' ELSE 'open' END AS outcome,
         x.ts AS exit_ts, x.price AS exit_price,
         CASE WHEN s.price <> 0 AND NOT isnan(s.price) THEN x.price / s.price - 1 END AS trade_return
  FROM signals s LEFT JOIN settled USING (id)
), signals AS (
  SELECT *, row_number() OVER (PARTITION BY token ORDER BY created_at, id) AS n
  FROM outcomes WHERE outcome <> 'no_levels' AND price > 0 AND isfinite(price)
), following AS (
  -- The first signal after each trade's end.
  SELECT s.token, s.n, min(f.n) AS next_n
  FROM signals s JOIN signals f ON f.token = s.token AND f.n > s.n AND f.created_at >= s.exit_ts
  GROUP BY 1, 2
), trades AS (
  SELECT token, n, 1 AS trade_no, 1 + coalesce(trade_return, 0) AS capital,
         greatest(1, 1 + coalesce(trade_return, 0)) AS peak
  FROM signals WHERE n = 1
  UNION ALL
  SELECT s.token, s.n, t.trade_no + 1, t.capital * (1 + coalesce(s.trade_return, 0)),
         greatest(t.peak, t.capital * (1 + coalesce(s.trade_return, 0)))
  FROM trades t JOIN following f ON f.token = t.token AND f.n = t.n
  JOIN signals s ON s.token = f.token AND s.n = f.next_n
)
SELECT id, token, trade_no, created_at, outcome, exit_ts, trade_return, capital, 1 - capital / peak AS drawdown
FROM trades JOIN signals USING (token, n)
