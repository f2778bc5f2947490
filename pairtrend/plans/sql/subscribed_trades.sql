-- Trades of the subscribed symbols.
SELECT * FROM trade_history WHERE symbol IN ('AAPL', 'GOOG', 'MSFT', 'TSLA')
