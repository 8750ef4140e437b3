SELECT msg_key, seq, make_timestamp(epoch_us(arrived_at)) AS arrived_at, msg_value
FROM space_state_messages
WHERE msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY seq DESC) = 1 AND msg_value IS NOT NULL
