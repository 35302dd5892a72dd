-- Board texts: price with separators and 4 decimals, levels with 2, time as HH:mm:ss.
SELECT token, format('{:,.4f}', round(price, 4)) AS price_text,
       CASE WHEN take_profit IS NOT NULL THEN format('{:,.2f}', round(take_profit, 2)) END AS tp_text,
       CASE WHEN stop_loss IS NOT NULL THEN format('{:,.2f}', round(stop_loss, 2)) END AS sl_text,
       strftime(created_at, '%H:%M:%S') AS time_text
FROM (SELECT *, row_number() OVER (PARTITION BY token ORDER BY created_at DESC, id DESC) AS rn FROM signal_log)
WHERE rn = 1
