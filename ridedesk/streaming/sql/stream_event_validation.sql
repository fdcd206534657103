SELECT
    event_time::DATE AS event_date,
    CASE
        WHEN ticket_id IS NULL THEN 'missing_ticket'
        WHEN ticket_id NOT IN (SELECT ticket_id FROM support_tickets) THEN 'unknown_ticket'
        WHEN agent_id IS NOT NULL AND agent_id NOT IN (SELECT agent_id FROM agents)
            THEN 'unknown_agent'
        WHEN event_time IS NULL THEN 'missing_time'
        ELSE 'ok'
    END AS verdict,
    count(*) AS event_count
FROM support_events
GROUP BY 1, 2
