-- Per pane: symbols present, mean of merged symbol means, latest price per symbol.
WITH u AS (SELECT DISTINCT ON (summary_id) * FROM price_summaries WHERE price_sum IS NOT NULL),
s AS (
  SELECT window_start, window_end, symbol, sum(price_sum) AS ps, sum(trade_count) AS tc,
         arg_max(latest_price, (latest_ts, latest_trade_id, latest_price))
           FILTER (WHERE latest_ts IS NOT NULL AND latest_trade_id IS NOT NULL AND latest_price IS NOT NULL) AS lp
  FROM u GROUP BY ALL)
SELECT window_start, window_end, count(*) AS symbol_count, avg(ps / tc) AS basket_avg,
       map_from_entries(coalesce(list((symbol, lp)) FILTER (WHERE lp IS NOT NULL), [])) AS latest_prices
FROM s WHERE tc > 0 GROUP BY ALL
