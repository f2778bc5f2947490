-- Target and peer values at the same time with their previous values and the decision.
WITH v AS (
  SELECT *, split_part(leg, ':', 1) AS strategy,
         CASE WHEN position(':' IN leg) > 0 THEN substr(leg, position(':' IN leg) + 1) END AS leg_name,
         CASE WHEN row_number() OVER (PARTITION BY leg ORDER BY ts, value_id) = 1 THEN 0.0
              ELSE lag(avg_price) OVER (PARTITION BY leg ORDER BY ts, value_id) END AS prev
  FROM leg_values)
SELECT t.strategy, t.ts, t.value_id AS target_value_id, p.value_id AS peer_value_id,
       t.avg_price AS target_avg, t.prev AS target_prev, p.avg_price AS peer_avg, p.prev AS peer_prev,
       CASE WHEN t.avg_price IS NULL OR t.prev IS NULL OR p.avg_price IS NULL OR p.prev IS NULL THEN NULL
            WHEN NOT isnan(t.avg_price) AND NOT isnan(t.prev) AND t.avg_price > t.prev
             AND NOT isnan(p.avg_price) AND NOT isnan(p.prev) AND p.avg_price > p.prev THEN 'BUY'
            ELSE 'SELL' END AS signal
FROM v t JOIN v p ON t.strategy = p.strategy AND t.ts = p.ts
WHERE t.leg_name = 'target' AND p.leg_name = 'peer'
