WITH RECURSIVE descent AS (
    SELECT
        ticket_id,
        if(parent_ticket_id IS NULL, 'rooted', 'broken') AS state,
        ticket_id AS root_ticket_id,
        0 AS depth
    FROM support_tickets t
    WHERE NOT EXISTS (FROM support_tickets p WHERE p.ticket_id = t.parent_ticket_id)
    UNION ALL
    SELECT c.ticket_id, state, root_ticket_id, depth + 1
    FROM descent d JOIN support_tickets c ON c.parent_ticket_id = d.ticket_id
)
SELECT ticket_id, coalesce(state, 'cycle') AS chain_state, root_ticket_id, depth, chain_tickets
FROM support_tickets
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_ticket_id) AS chain_tickets FROM descent)
USING (ticket_id)
