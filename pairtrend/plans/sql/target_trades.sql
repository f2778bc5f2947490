-- Trades of the target symbol.
SELECT * FROM trade_history WHERE symbol = 'AAPL'
