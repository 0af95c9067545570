SELECT message_id, refusal AS reason, field FROM valid_messages
