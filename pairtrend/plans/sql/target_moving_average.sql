-- The target (AAPL) mean per sliding window.
WITH w AS (
  SELECT price, epoch_us(ts) // 30000000 - r.k AS k
  FROM trade_history, range(2) r(k)
  WHERE symbol = 'AAPL' AND price IS NOT NULL AND ts IS NOT NULL)
SELECT to_timestamp(k * 30) AS window_start, to_timestamp(k * 30 + 60) AS window_end,
       count(*) AS trade_count, sum(price) AS price_sum, avg(price) AS avg_price
FROM w GROUP BY k
