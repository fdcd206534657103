SELECT
    date_trunc('hour', event_time) AS hour_start,
    support_team,
    count(*) AS event_count,
    count(*) FILTER (escalation_flag) AS escalation_events,
    coalesce(sum(handling_minutes), 0) AS handling_minutes,
    coalesce(sum(handling_minutes::DECIMAL(28, 2) * cost_per_hour), 0)::DOUBLE / 60 AS labor_cost
FROM support_events JOIN agents USING (agent_id)
WHERE event_time IS NOT NULL
GROUP BY ALL
