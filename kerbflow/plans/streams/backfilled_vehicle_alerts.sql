SELECT msg_key, msg_value FROM alert_messages
