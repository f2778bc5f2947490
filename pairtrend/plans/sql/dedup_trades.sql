-- Distinct trade rows with their number of copies.
SELECT symbol, trade_id, price, size, exchange, ts, count(*) AS copies
FROM trade_history GROUP BY ALL
