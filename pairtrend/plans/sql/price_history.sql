-- Ordered prices of each subscribed symbol per sliding window.
WITH w AS (
  SELECT symbol, price, ts, trade_id, epoch_us(ts) // 30000000 - r.k AS k
  FROM trade_history, range(2) r(k)
  WHERE symbol IN ('AAPL', 'GOOG', 'MSFT', 'TSLA') AND price IS NOT NULL AND ts IS NOT NULL)
SELECT to_timestamp(k * 30) AS window_start, to_timestamp(k * 30 + 60) AS window_end, symbol,
       list(price ORDER BY ts, trade_id, price) AS prices
FROM w GROUP BY k, symbol
