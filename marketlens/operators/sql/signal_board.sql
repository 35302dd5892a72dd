-- Latest signal per token (created_at, then id) with its activity.
SELECT id, token, price, probability, signal_status, take_profit, stop_loss, created_at,
       CASE WHEN probability > 0 AND contains(signal_status, 'LONG') THEN 'Active' ELSE 'Idle' END AS activity
FROM (SELECT *, row_number() OVER (PARTITION BY token ORDER BY created_at DESC, id DESC) AS rn FROM signal_log)
WHERE rn = 1
