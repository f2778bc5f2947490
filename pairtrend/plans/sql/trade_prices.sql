-- Event time and price of every trade.
SELECT ts, price FROM trade_history
