-- Target and peer values of the same strategy and 30 s window, all pairs.
WITH v AS (
  SELECT *, split_part(leg, ':', 1) AS strategy,
         CASE WHEN position(':' IN leg) > 0 THEN substr(leg, position(':' IN leg) + 1) END AS leg_name,
         epoch_us(ts) // 30000000 AS k
  FROM leg_values)
SELECT t.strategy, to_timestamp(t.k * 30) AS window_start, to_timestamp(t.k * 30 + 30) AS window_end,
       t.value_id AS target_value_id, p.value_id AS peer_value_id,
       t.avg_price AS target_avg, p.avg_price AS peer_avg
FROM v t JOIN v p ON t.strategy = p.strategy AND t.k = p.k
WHERE t.leg_name = 'target' AND p.leg_name = 'peer'
