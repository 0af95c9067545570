SELECT DISTINCT message_id, publish_time, payload FROM messages
