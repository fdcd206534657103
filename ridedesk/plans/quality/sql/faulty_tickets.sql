SELECT * FROM (
    SELECT
        ticket_id,
        unnest([
            if(trip_id IS NULL, 'missing_trip', NULL),
            if(trip_id IS NOT NULL AND trip_id NOT IN (SELECT trip_id FROM trips),
                'unknown_trip', NULL),
            if(resolved_at < opened_at, 'resolved_before_opened', NULL),
            if(parent_ticket_id = ticket_id, 'own_parent', NULL),
            if(parent_ticket_id NOT IN (SELECT ticket_id FROM support_tickets),
                'unknown_parent', NULL),
            if(initial_agent_id IN (SELECT agent_id FROM agents), NULL, 'invalid_initial_agent')
        ]) AS rule,
        trip_id, rider_id, parent_ticket_id, issue_type, opened_at, resolved_at,
        (epoch_us(resolved_at) - epoch_us(opened_at)) / 6e7 AS resolution_minutes
    FROM support_tickets
)
WHERE rule IS NOT NULL
