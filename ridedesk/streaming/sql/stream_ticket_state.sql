SELECT
    ticket_id,
    count(*) AS event_count,
    min(event_time) AS first_event_at,
    max(event_time) AS last_event_at,
    last(event_type ORDER BY event_time, event_id) AS last_event_type,
    last(agent_id ORDER BY event_time, event_id) FILTER (agent_id IS NOT NULL) AS current_agent_id,
    count(*) FILTER (escalation_flag) > 0 AS was_escalated,
    coalesce(sum(handling_minutes), 0) AS handling_minutes,
    last(if(event_type = 'resolved', event_time, NULL) ORDER BY event_time, event_id)
        FILTER (event_type IN ('resolved', 'reopened')) AS resolved_at
FROM support_events
WHERE ticket_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ticket_id
