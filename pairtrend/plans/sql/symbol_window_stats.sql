-- Count, sum, mean and latest price per symbol and sliding window.
WITH w AS (
  SELECT symbol, price, ts, trade_id, epoch_us(ts) // 30000000 - r.k AS k
  FROM trade_history, range(2) r(k)
  WHERE symbol IS NOT NULL AND price IS NOT NULL AND ts IS NOT NULL)
SELECT to_timestamp(k * 30) AS window_start, to_timestamp(k * 30 + 60) AS window_end, symbol,
       count(*) AS trade_count, sum(price) AS price_sum, avg(price) AS avg_price,
       arg_max(price, (ts, trade_id, price)) AS latest_price
FROM w GROUP BY k, symbol
