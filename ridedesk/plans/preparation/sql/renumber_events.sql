SELECT
    event_id,
    event_time,
    row_number() OVER (ORDER BY event_time NULLS LAST, event_id) AS event_no,
    printf('EVT%07d', event_no) AS new_event_id
FROM support_events
