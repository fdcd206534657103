SELECT
    event_id, ticket_id, event_time, event_type,
    row_number() OVER steps AS step_no,
    (epoch_us(event_time) - epoch_us(coalesce(lag(event_time) OVER steps, opened_at))) / 6e7
        AS gap_minutes,
    (epoch_us(event_time) - epoch_us(opened_at)) / 6e7 AS elapsed_minutes,
    sum(coalesce(handling_minutes, 0)) OVER steps AS handling_to_date
FROM support_events JOIN support_tickets USING (ticket_id)
WHERE event_time IS NOT NULL
WINDOW steps AS (PARTITION BY ticket_id ORDER BY event_time, event_id)
