-- Lines that are neither a header nor a parsable trade, with the first failing check.
WITH l AS (SELECT *, string_split(rtrim(value, ','), ',') AS f FROM trade_lines WHERE split_part(value, ',', 1) <> 'Symbol'),
c AS (
  SELECT *,
    CASE WHEN len(f) < 6 THEN 'too_few_fields'
         WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+') OR TRY_CAST(f[2] AS BIGINT) IS NULL THEN 'bad_trade_id'
         WHEN NOT regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR TRY_CAST(f[3] AS DOUBLE) IS NULL THEN 'bad_price'
         WHEN NOT regexp_full_match(f[4], '[+-]?[0-9]+') OR TRY_CAST(f[4] AS INTEGER) IS NULL THEN 'bad_size'
         WHEN NOT regexp_full_match(f[6], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') OR TRY_CAST(f[6] AS TIMESTAMP) IS NULL
              OR CAST(f[6][12:13] AS INTEGER) > 23 THEN 'bad_time'
    END AS reason
  FROM l)
SELECT line_id, file_name, line_no, value, reason FROM c WHERE reason IS NOT NULL
