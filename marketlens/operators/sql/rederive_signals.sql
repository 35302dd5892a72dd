-- Status and levels recomputed from price and probability/100, compared with the stored ones.
WITH s AS (
  SELECT l.*, l.probability / 100.0 AS p, coalesce(t.min_probability, 0.52) AS minp,
         t.take_profit AS tpf, t.stop_loss AS slf
  FROM signal_log l LEFT JOIN token_params t ON l.token = t.token
  WHERE l.probability IS NOT NULL
), d AS (
  SELECT *, CASE WHEN p >= minp THEN 'LONG' ELSE 'Wait & See' END AS st FROM s
), lv AS (
  SELECT *, CASE WHEN st = 'LONG' THEN price * (1 + tpf) END AS tp, CASE WHEN st = 'LONG' THEN price * (1 - slf) END AS sl
  FROM d
)
SELECT id, token, price, st AS signal_status, tp AS take_profit, sl AS stop_loss,
       coalesce(signal_status = st
         AND ((take_profit IS NULL AND tp IS NULL) OR coalesce(abs(take_profit - tp) <= 1e-9 * greatest(abs(take_profit), abs(tp)), false))
         AND ((stop_loss IS NULL AND sl IS NULL) OR coalesce(abs(stop_loss - sl) <= 1e-9 * greatest(abs(stop_loss), abs(sl)), false)),
         false) AS matches
FROM lv
