-- Partial summaries merged per symbol and pane, copies counted once.
WITH u AS (SELECT DISTINCT ON (summary_id) * FROM price_summaries WHERE price_sum IS NOT NULL)
SELECT symbol, window_start, window_end, sum(price_sum) AS price_sum,
       sum(trade_count)::BIGINT AS trade_count,
       CASE WHEN sum(trade_count) = 0 THEN 0.0 ELSE sum(price_sum) / sum(trade_count) END AS avg_price
FROM u GROUP BY ALL
