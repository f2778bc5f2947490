-- Mean of per-symbol mean prices per sliding window, each symbol counted once.
WITH w AS (
  SELECT symbol, price, epoch_us(ts) // 30000000 - r.k AS k
  FROM trade_history, range(2) r(k)
  WHERE symbol IS NOT NULL AND price IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT k, symbol, avg(price) AS m FROM w GROUP BY k, symbol)
SELECT to_timestamp(k * 30) AS window_start, to_timestamp(k * 30 + 60) AS window_end,
       count(*) AS symbol_count, avg(m) AS basket_avg
FROM s GROUP BY k
