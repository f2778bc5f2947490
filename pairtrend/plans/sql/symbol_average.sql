-- Mean price per symbol and 60 s window sliding by 30 s; each trade lies in two windows.
WITH w AS (
  SELECT symbol, price, epoch_us(ts) // 30000000 - r.k AS k
  FROM trade_history, range(2) r(k)
  WHERE symbol IS NOT NULL AND price IS NOT NULL AND ts IS NOT NULL)
SELECT to_timestamp(k * 30) AS window_start, to_timestamp(k * 30 + 60) AS window_end, symbol,
       count(*) AS trade_count, avg(price) AS avg_price
FROM w GROUP BY k, symbol
