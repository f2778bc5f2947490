-- Feed messages that are JSON objects with type exactly "trade".
SELECT msg_id, received_at, value FROM feed_messages
WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'
  AND json_type(value::JSON -> 'type') = 'VARCHAR' AND value::JSON ->> 'type' = 'trade'
