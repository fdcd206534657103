SELECT
    agent_id, support_team, location, active_flag,
    (SELECT count(*) FROM support_tickets WHERE initial_agent_id = agent_id) AS owned_tickets,
    count(event_id) AS event_count,
    count(DISTINCT ticket_id) AS handled_tickets,
    count(DISTINCT event_time::DATE) AS active_days,
    count(*) FILTER (escalation_flag) AS escalation_events,
    coalesce(sum(e.handling_minutes), 0) AS handling_minutes,
    round((coalesce(sum(e.handling_minutes), 0) * cost_per_hour * 10000)::HUGEINT // 600 * 0.001, 2)
        AS labor_cost
FROM agents
LEFT JOIN (FROM support_events SEMI JOIN support_tickets USING (ticket_id)) e USING (agent_id)
GROUP BY agent_id, support_team, location, active_flag, cost_per_hour
