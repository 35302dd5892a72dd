-- 1 when the absolute move three rows ahead reaches the token's label move (default 0.018).
WITH clean AS (
  SELECT token, ts, open, high, low, close,
         CASE WHEN volume::VARCHAR IN ('nan', '-nan') THEN NULL ELSE volume END AS volume
  FROM (SELECT *, row_number() OVER (
            PARTITION BY token, ts
            ORDER BY load_id DESC, (close IS NOT NULL) DESC, close DESC, (volume IS NOT NULL) DESC, volume DESC,
            (open IS NOT NULL) DESC, open DESC, (high IS NOT NULL) DESC, high DESC, (low IS NOT NULL) DESC, low DESC) AS rn
        FROM bar_history)
  WHERE rn = 1 AND close IS NOT NULL AND close::VARCHAR NOT IN ('nan', '-nan')
)
SELECT c.token, c.ts, c.close, coalesce(p.label_move, 0.018) AS move,
       CAST(CASE WHEN abs(lead(c.close, 3) OVER (PARTITION BY c.token ORDER BY c.ts) - c.close) / nullif(c.close, 0)
                      >= coalesce(p.label_move, 0.018) THEN 1 ELSE 0 END AS INTEGER) AS label
FROM clean c LEFT JOIN token_params p ON c.token = p.token
