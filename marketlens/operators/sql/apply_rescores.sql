-- Even ids with a probability are rescored with p = 1 - probability/100; all fields replaced.
WITH s AS (
  SELECT l.*, 1 - l.probability / 100.0 AS np, coalesce(t.min_probability, 0.52) AS minp,
         t.take_profit AS tpf, t.stop_loss AS slf,
         (l.id % 2 = 0 AND l.probability IS NOT NULL) AS hit
  FROM signal_log l LEFT JOIN token_params t ON l.token = t.token
), d AS (SELECT *, CASE WHEN np >= minp THEN 'LONG' ELSE 'Wait & See' END AS st FROM s)
SELECT id, token, price,
       CASE WHEN hit THEN round(np * 100, 2) ELSE probability END AS probability,
       CASE WHEN hit THEN st ELSE signal_status END AS signal_status,
       CASE WHEN hit THEN (CASE WHEN st = 'LONG' THEN price * (1 + tpf) END) ELSE take_profit END AS take_profit,
       CASE WHEN hit THEN (CASE WHEN st = 'LONG' THEN price * (1 - slf) END) ELSE stop_loss END AS stop_loss,
       created_at
FROM d
