-- Each series value with the value of the row before it by (ts, value_id), 0.0 first.
SELECT value_id, leg, ts, avg_price,
       CASE WHEN row_number() OVER (PARTITION BY leg ORDER BY ts, value_id) = 1 THEN 0.0
            ELSE lag(avg_price) OVER (PARTITION BY leg ORDER BY ts, value_id) END AS prev_avg_price
FROM leg_values
