-- The tick with the largest (ts, tick_id) per token, ignoring unusable prices.
SELECT token, ts, price, tick_id FROM (
  SELECT split_part(ticker, '-', 1) AS token, ts, price, tick_id,
         row_number() OVER (PARTITION BY split_part(ticker, '-', 1) ORDER BY ts DESC, tick_id DESC) AS rn
  FROM ticks WHERE price IS NOT NULL AND price::VARCHAR NOT IN ('nan', '-nan'))
WHERE rn = 1
