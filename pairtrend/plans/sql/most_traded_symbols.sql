-- The ten symbols with the most valid trades.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, symbol) AS INTEGER) AS rank, symbol,
       count(*) AS trade_count
FROM trade_history
WHERE symbol IS NOT NULL AND price IS NOT NULL AND ts IS NOT NULL
GROUP BY symbol ORDER BY rank LIMIT 10
