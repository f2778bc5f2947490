-- Every trade with a time in each of its two sliding windows.
SELECT trade_id, ts, to_timestamp((epoch_us(ts) // 30000000 - r.k) * 30) AS window_start,
       to_timestamp((epoch_us(ts) // 30000000 - r.k) * 30 + 60) AS window_end
FROM trade_history, range(2) r(k) WHERE ts IS NOT NULL
