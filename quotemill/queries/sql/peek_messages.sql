SELECT msg_id, (row_number() OVER (ORDER BY msg_id))::INTEGER AS position, msg_key, payload
FROM tick_messages
ORDER BY msg_id
LIMIT 5
