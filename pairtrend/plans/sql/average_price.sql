-- Sum, count and mean of non-null prices per symbol (null symbol as one group).
SELECT symbol,
       CASE WHEN count(price) = 0 THEN 0.0 ELSE sum(price) END AS price_sum,
       count(price) AS trade_count,
       CASE WHEN count(price) = 0 THEN 0.0 ELSE sum(price) / count(price) END AS avg_price
FROM trade_history GROUP BY symbol
