-- Trades of every symbol but the target, null symbols included.
SELECT * FROM trade_history WHERE symbol IS DISTINCT FROM 'AAPL'
