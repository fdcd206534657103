SELECT event_id, ticket_id, event_time, event_type, agent_id
FROM support_events ANTI JOIN support_tickets USING (ticket_id)
