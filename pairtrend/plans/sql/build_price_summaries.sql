-- Per symbol and 30 s pane: sum, count, latest trade and ordered prices of valid trades.
SELECT symbol, to_timestamp((epoch_us(ts) // 30000000) * 30) AS window_start,
       to_timestamp((epoch_us(ts) // 30000000) * 30 + 30) AS window_end,
       sum(price) AS price_sum, count(*) AS trade_count,
       arg_max(ts, (ts, trade_id, price)) AS latest_ts, arg_max(trade_id, (ts, trade_id, price)) AS latest_trade_id,
       arg_max(price, (ts, trade_id, price)) AS latest_price,
       list(price ORDER BY ts, trade_id, price) AS prices
FROM trade_history
WHERE symbol IS NOT NULL AND price IS NOT NULL AND ts IS NOT NULL
GROUP BY symbol, epoch_us(ts) // 30000000
