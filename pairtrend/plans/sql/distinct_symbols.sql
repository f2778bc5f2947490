-- Exact number of distinct symbols per sliding window.
WITH w AS (
  SELECT symbol, epoch_us(ts) // 30000000 - r.k AS k
  FROM trade_history, range(2) r(k)
  WHERE symbol IS NOT NULL AND price IS NOT NULL AND ts IS NOT NULL)
SELECT to_timestamp(k * 30) AS window_start, to_timestamp(k * 30 + 60) AS window_end,
       count(DISTINCT symbol) AS symbol_count
FROM w GROUP BY k
