-- Age of each known token's newest stored bar at 2026-12-01 00:00:00.
WITH tokens AS (
  SELECT token FROM token_params
  UNION SELECT token FROM bar_history
  UNION SELECT regexp_extract(file_name, '([^/]+)_1h\.csv$', 1) FROM bar_exports
), newest AS (
  SELECT token, max(ts) AS newest_ts FROM bar_history GROUP BY token
)
SELECT t.token, n.newest_ts,
       epoch_us(TIMESTAMP '2026-12-01 00:00:00' - n.newest_ts) / 3600000000.0 AS age_hours,
       CASE WHEN n.newest_ts IS NULL THEN 'missing'
            WHEN TIMESTAMP '2026-12-01 00:00:00' - n.newest_ts > INTERVAL 2 HOUR THEN 'stale'
            ELSE 'current' END AS status
FROM tokens t LEFT JOIN newest n USING (token)
WHERE t.token IS NOT NULL
