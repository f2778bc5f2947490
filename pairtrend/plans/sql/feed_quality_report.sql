-- Feed messages counted by kind: null, not_json, trade_ok, trade_bad, the type text, or untyped.
WITH m AS (SELECT value, TRY_CAST(value AS JSON) AS j FROM feed_messages),
k AS (
  SELECT CASE
    WHEN value IS NULL THEN 'null'
    WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_json'
    WHEN json_type(j->'type') = 'VARCHAR' AND j->>'type' = 'trade' THEN
      CASE WHEN json_type(j->'symbol') = 'VARCHAR'
                AND json_type(j->'price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                AND json_type(j->'ts') = 'VARCHAR'
                AND regexp_full_match(j->>'ts', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)')
                AND TRY_CAST(regexp_replace(j->>'ts', '(Z|\+00:00)$', '') AS TIMESTAMP) IS NOT NULL
           THEN 'trade_ok' ELSE 'trade_bad' END
    WHEN json_type(j->'type') = 'VARCHAR' THEN j->>'type'
    ELSE 'untyped' END AS kind
  FROM m)
SELECT kind, count(*) AS n FROM k GROUP BY kind
