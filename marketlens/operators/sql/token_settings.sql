-- Settings of every token in the parameters, the history or the ticks, with defaults.
WITH tokens AS (
  SELECT token FROM token_params UNION SELECT token FROM bar_history
  UNION SELECT split_part(ticker, '-', 1) FROM ticks
)
SELECT t.token, p.token IS NOT NULL AS listed, coalesce(p.label_move, 0.018) AS label_move,
       coalesce(p.min_probability, 0.52) AS min_probability, p.take_profit, p.stop_loss
FROM tokens t LEFT JOIN token_params p USING (token)
WHERE t.token IS NOT NULL
