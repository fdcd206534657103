WITH contacts AS (
    SELECT
        ticket_id, rider_id, opened_at,
        unnest(['trip ' || trip_id, 'issue ' || issue_type]) AS topic
    FROM support_tickets
    WHERE opened_at IS NOT NULL
),
follow_ups AS (
    SELECT
        t.ticket_id, n.ticket_id AS next_id,
        epoch_us(n.opened_at) - epoch_us(t.opened_at) AS wait
    FROM contacts t
    ASOF JOIN (SELECT * REPLACE (min(ticket_id) AS ticket_id) FROM contacts GROUP BY ALL) n
        ON n.rider_id = t.rider_id AND n.topic = t.topic AND t.opened_at < n.opened_at
    WHERE wait <= 168 * 3600000000
    QUALIFY row_number() OVER (PARTITION BY t.ticket_id ORDER BY wait, next_id) = 1
)
SELECT
    ticket_id,
    (next_id IS NOT NULL)::INT AS had_repeat_contact,
    next_id AS next_ticket_id,
    wait / 36e8 AS hours_to_next
FROM support_tickets LEFT JOIN follow_ups USING (ticket_id)
