-- The 30 s tumbling window of each series value.
SELECT value_id, leg, ts, to_timestamp((epoch_us(ts) // 30000000) * 30) AS window_start,
       to_timestamp((epoch_us(ts) // 30000000) * 30 + 30) AS window_end
FROM leg_values
