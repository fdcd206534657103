-- Tickets that repeat their parent: same rider and issue, within seven days of its resolution.
SELECT c.*, p.resolved_at AS parent_resolved_at
FROM support_tickets c
JOIN support_tickets p USING (rider_id, issue_type)
WHERE p.ticket_id = c.parent_ticket_id
  AND epoch_us(c.opened_at) - epoch_us(p.resolved_at) BETWEEN 0 AND 168 * 3600000000
