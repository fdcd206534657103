SELECT
    ticket_id,
    t.status AS old_status,
    t.resolved_at AS old_resolved_at,
    'resolved' AS status,
    max(event_time) AS resolved_at,
    max(epoch_us(event_time) - epoch_us(opened_at)) / 6e7 AS resolution_minutes
FROM support_tickets t JOIN support_events USING (ticket_id)
WHERE (t.resolved_at IS NULL OR t.resolved_at < opened_at)
  AND event_type = 'resolved' AND event_time >= opened_at
GROUP BY 1, 2, 3
