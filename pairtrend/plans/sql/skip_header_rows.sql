-- CSV lines whose first field is not exactly Symbol.
SELECT line_id, file_name, line_no, value FROM trade_lines
WHERE split_part(value, ',', 1) <> 'Symbol'
