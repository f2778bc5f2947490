-- Event time as epoch milliseconds, rounded down.
SELECT trade_id, ts, CAST(floor(epoch_us(ts) / 1000) AS BIGINT) AS event_ms FROM trade_history
