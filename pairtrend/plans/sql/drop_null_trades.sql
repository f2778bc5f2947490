-- Trades with a symbol, a price and a time.
SELECT * FROM trade_history WHERE symbol IS NOT NULL AND price IS NOT NULL AND ts IS NOT NULL
