-- Latest valid trade per symbol by (ts, trade_id, price).
SELECT symbol, arg_max(ts, (ts, trade_id, price)) AS ts,
       arg_max(trade_id, (ts, trade_id, price)) AS trade_id,
       arg_max(price, (ts, trade_id, price)) AS price
FROM trade_history
WHERE symbol IS NOT NULL AND price IS NOT NULL AND ts IS NOT NULL
GROUP BY symbol
