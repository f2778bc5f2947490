-- Sliding 60 s means per symbol from aligned 30 s pane summaries.
WITH u AS (
  SELECT DISTINCT ON (summary_id) * FROM price_summaries
  WHERE price_sum IS NOT NULL AND epoch_us(window_end) - epoch_us(window_start) = 30000000
    AND epoch_us(window_start) % 30000000 = 0),
w AS (SELECT symbol, price_sum, trade_count, epoch_us(window_start) // 30000000 - r.k AS k
      FROM u, range(2) r(k))
SELECT symbol, to_timestamp(k * 30) AS window_start, to_timestamp(k * 30 + 60) AS window_end,
       sum(trade_count)::BIGINT AS trade_count, sum(price_sum) / sum(trade_count) AS avg_price
FROM w GROUP BY k, symbol HAVING sum(trade_count) > 0
