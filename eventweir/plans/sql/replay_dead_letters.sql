WITH RECURSIVE layers(failed_at, wrappers, payload) AS (
    SELECT failed_at, 0, failed_data FROM dead_letter_history
    UNION ALL
    SELECT failed_at, wrappers + 1, wrapped
    FROM layers JOIN judged_objects USING (payload)
    WHERE wrapped IS NOT NULL
)
SELECT failed_at, wrappers, if(event IS NULL, 'still_dead', 'recovered') AS outcome,
       event_tag, event AS event_name, event_uuid, user_uuid, event_time
FROM layers
ANTI JOIN (SELECT payload FROM judged_objects WHERE wrapped IS NOT NULL) USING (payload)
LEFT JOIN (SELECT * FROM judged_objects WHERE event IS NOT NULL) USING (payload)
