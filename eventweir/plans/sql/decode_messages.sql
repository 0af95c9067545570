SELECT message_id, if(reason IS NULL, 'valid', 'bad') AS route, reason, event,
       if(reason IS NULL, NULL, payload) AS bad_payload
FROM judged_inputs
WHERE source = 'live'
