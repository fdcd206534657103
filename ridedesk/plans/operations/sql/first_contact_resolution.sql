-- uses: ticket_facts
SELECT
    issue_type,
    channel,
    count(*) AS eligible_tickets,
    count(*) FILTER (escalated + repeated = 0) AS first_contact_tickets,
    100 * first_contact_tickets / eligible_tickets AS fcr_pct
FROM ticket_facts
WHERE parent_ticket_id IS NULL AND status = 'resolved' AND micros IS NOT NULL
GROUP BY issue_type, channel
