-- Every stored row unchanged plus one flat bar per distinct tick with a usable price.
SELECT token, ts, open, high, low, close, volume, load_id, CAST(NULL AS BIGINT) AS tick_id FROM bar_history
UNION ALL
SELECT DISTINCT split_part(ticker, '-', 1), ts, price, price, price, price, 0.0, CAST(NULL AS BIGINT), tick_id
FROM ticks WHERE price IS NOT NULL AND price::VARCHAR NOT IN ('nan', '-nan')
