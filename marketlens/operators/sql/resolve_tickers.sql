-- Every ticker seen, its token, whether it is listed, and its distinct tick count.
SELECT t.ticker, split_part(t.ticker, '-', 1) AS token,
       EXISTS (SELECT 1 FROM token_params p WHERE p.ticker = t.ticker) AS listed,
       count(DISTINCT t.tick_id) AS n_ticks
FROM ticks t GROUP BY t.ticker
