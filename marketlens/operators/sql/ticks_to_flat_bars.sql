-- One flat bar per distinct tick with a usable price.
SELECT DISTINCT split_part(ticker, '-', 1) AS token, ts, price AS open, price AS high, price AS low, price AS close,
       0.0 AS volume, tick_id
FROM ticks WHERE price IS NOT NULL AND price::VARCHAR NOT IN ('nan', '-nan')
