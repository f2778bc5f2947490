-- The sixth field of each non-header line with six or more fields, parsed strictly as UTC.
WITH l AS (SELECT line_id, value, string_split(value, ',') AS f FROM trade_lines
           WHERE split_part(value, ',', 1) <> 'Symbol')
SELECT line_id, f[6] AS time_text,
       CASE WHEN regexp_full_match(f[6], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            AND CAST(f[6][12:13] AS INTEGER) < 24
            THEN timezone('UTC', TRY_CAST(f[6] AS TIMESTAMP)) END AS ts
FROM l WHERE len(f) >= 6
