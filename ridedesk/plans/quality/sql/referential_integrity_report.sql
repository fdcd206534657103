WITH links (child_table, child_column, parent_table, child_keys) AS (
    SELECT 'trips', 'rider_id', 'riders', list(rider_id) FROM trips
    UNION ALL SELECT 'support_tickets', 'trip_id', 'trips', list(trip_id) FROM support_tickets
    UNION ALL SELECT 'support_tickets', 'rider_id', 'riders', list(rider_id) FROM support_tickets
    UNION ALL SELECT 'support_tickets', 'parent_ticket_id', 'support_tickets',
        list(parent_ticket_id) FROM support_tickets
    UNION ALL SELECT 'support_tickets', 'initial_agent_id', 'agents', list(initial_agent_id)
        FROM support_tickets
    UNION ALL SELECT 'support_events', 'ticket_id', 'support_tickets', list(ticket_id)
        FROM support_events
    UNION ALL SELECT 'support_events', 'agent_id', 'agents', list(agent_id) FROM support_events
    UNION ALL SELECT 'financial_adjustments', 'ticket_id', 'support_tickets', list(ticket_id)
        FROM financial_adjustments
    UNION ALL SELECT 'financial_adjustments', 'trip_id', 'trips', list(trip_id)
        FROM financial_adjustments
    UNION ALL SELECT 'customer_feedback', 'ticket_id', 'support_tickets', list(ticket_id)
        FROM customer_feedback
    UNION ALL SELECT 'customer_feedback', 'rider_id', 'riders', list(rider_id)
        FROM customer_feedback
    UNION ALL SELECT 'experiment_assignments', 'ticket_id', 'support_tickets', list(ticket_id)
        FROM experiment_assignments
),
parents (parent_table, id) AS (
    SELECT 'riders', rider_id FROM riders
    UNION ALL SELECT 'trips', trip_id FROM trips
    UNION ALL SELECT 'support_tickets', ticket_id FROM support_tickets
    UNION ALL SELECT 'agents', agent_id FROM agents
),
orphans AS (
    SELECT child_table, child_column, count(id) AS orphan_rows, count(DISTINCT id) AS orphan_keys
    FROM (SELECT * EXCLUDE child_keys, unnest(child_keys) AS id FROM links)
    ANTI JOIN parents USING (parent_table, id)
    GROUP BY ALL
)
SELECT
    child_table, child_column, parent_table,
    coalesce(len(child_keys), 0) AS child_rows,
    coalesce(len(child_keys) - list_count(child_keys), 0) AS null_rows,
    coalesce(orphan_rows, 0) AS orphan_rows,
    coalesce(orphan_keys, 0) AS orphan_keys
FROM links LEFT JOIN orphans USING (child_table, child_column)
