-- uses: strict_repeats
WITH counted AS (
    SELECT
        ticket_id,
        (SELECT count(*) FROM support_tickets c WHERE c.parent_ticket_id = t.ticket_id)
            AS child_tickets,
        (SELECT count(*) FROM strict_repeats c WHERE c.parent_ticket_id = t.ticket_id)
            AS strict_child_tickets
    FROM support_tickets t
)
SELECT *, (child_tickets > 0)::INT AS loose_repeat, (strict_child_tickets > 0)::INT AS strict_repeat
FROM counted
