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
