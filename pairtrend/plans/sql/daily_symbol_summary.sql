-- Per UTC day and symbol: count, mean and latest price.
SELECT CAST(to_timestamp((epoch_us(ts) // 86400000000) * 86400) AS DATE) AS day, symbol,
       count(*) AS trade_count, avg(price) AS avg_price,
       arg_max(price, (ts, trade_id, price)) AS latest_price
FROM trade_history
WHERE symbol IS NOT NULL AND price IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
