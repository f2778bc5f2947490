-- Both legs per window with their previous values, before pairing.
-- (Exact means and NaN detection as in trade_signals.sql.)
WITH t AS (
  SELECT symbol, price, epoch_us(ts) AS us
  FROM trade_history
  WHERE symbol IN ('AAPL', 'GOOG', 'MSFT', 'TSLA') AND price IS NOT NULL AND ts IS NOT NULL),
w AS (
  SELECT symbol, price, (floor(us / 30000000)::BIGINT - r.k) AS wk FROM t, range(2) r(k)),
sym AS (
  SELECT wk, symbol, count(*) AS n, bool_or(lower(CAST(price AS VARCHAR)) IN ('nan', '-nan', 'inf', '-inf', 'infinity', '-infinity')) AS bad, avg(price) AS davg,
         sum(CASE WHEN lower(CAST(price AS VARCHAR)) IN ('nan', '-nan', 'inf', '-inf', 'infinity', '-infinity') THEN 0 ELSE TRY_CAST(round(price * 10000) AS HUGEINT) END) AS ticks
  FROM w GROUP BY ALL),
symm AS (
  SELECT *, CASE WHEN bad THEN NULL ELSE (ticks * CAST(10000000000000000 AS HUGEINT)) // n END AS xm FROM sym),
legs AS (
  SELECT wk,
         count(*) FILTER (WHERE symbol = 'AAPL') AS t_n,
         max(davg) FILTER (WHERE symbol = 'AAPL') AS t_d,
         max(xm) FILTER (WHERE symbol = 'AAPL') AS t_x,
         count(*) FILTER (WHERE symbol <> 'AAPL') AS p_n,
         avg(davg) FILTER (WHERE symbol <> 'AAPL') AS p_d,
         CASE WHEN count(xm) FILTER (WHERE symbol <> 'AAPL') = count(*) FILTER (WHERE symbol <> 'AAPL')
              THEN (sum(xm) FILTER (WHERE symbol <> 'AAPL')) // (count(*) FILTER (WHERE symbol <> 'AAPL')) // 100 END AS p_x
  FROM symm GROUP BY wk),
tl AS (SELECT 'target' AS leg, wk, t_d AS v, coalesce(lag(t_d) OVER (ORDER BY wk), 0.0) AS prev FROM legs WHERE t_n > 0),
pl AS (SELECT 'peer' AS leg, wk, p_d AS v, coalesce(lag(p_d) OVER (ORDER BY wk), 0.0) AS prev FROM legs WHERE p_n > 0)
SELECT leg, to_timestamp(wk * 30) AS window_start, to_timestamp(wk * 30 + 60) AS window_end,
       v AS avg_price, prev AS prev_avg_price
FROM (SELECT * FROM tl UNION ALL SELECT * FROM pl)
