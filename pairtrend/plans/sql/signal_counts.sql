-- Daily BUY and SELL counts of the standard signals.
-- (Exact means and NaN detection as in trade_signals.sql.)
WITH s AS (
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
  tl AS (
    SELECT wk, t_d, t_x,
           coalesce(lag(t_d) OVER (ORDER BY wk), 0.0) AS t_pd,
           CASE WHEN lag(wk) OVER (ORDER BY wk) IS NULL THEN 0 ELSE lag(t_x) OVER (ORDER BY wk) END AS t_px
    FROM legs WHERE t_n > 0),
  pl AS (
    SELECT wk, p_d, p_x,
           coalesce(lag(p_d) OVER (ORDER BY wk), 0.0) AS p_pd,
           CASE WHEN lag(wk) OVER (ORDER BY wk) IS NULL THEN 0 ELSE lag(p_x) OVER (ORDER BY wk) END AS p_px
    FROM legs WHERE p_n > 0)
  SELECT to_timestamp(tl.wk * 30) AS window_start, to_timestamp(tl.wk * 30 + 60) AS window_end,
         t_d AS target_avg, t_pd AS target_prev, p_d AS peer_avg, p_pd AS peer_prev,
         CASE WHEN (CASE WHEN t_x IS NOT NULL AND t_px IS NOT NULL THEN t_x > t_px
                         ELSE NOT isnan(t_d) AND NOT isnan(t_pd) AND t_d > t_pd END)
               AND (CASE WHEN p_x IS NOT NULL AND p_px IS NOT NULL THEN p_x > p_px
                         ELSE NOT isnan(p_d) AND NOT isnan(p_pd) AND p_d > p_pd END)
              THEN 'BUY' ELSE 'SELL' END AS signal
  FROM tl JOIN pl USING (wk)
)
SELECT CAST(window_start AS DATE) AS day, count(*) FILTER (WHERE signal = 'BUY') AS buy,
       count(*) FILTER (WHERE signal = 'SELL') AS sell
FROM s GROUP BY ALL
