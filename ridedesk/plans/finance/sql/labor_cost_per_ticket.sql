-- uses: support_cost_per_ticket
SELECT ticket_id, coalesce(sum(handling_minutes), 0) AS agent_minutes, agent_labor_cost
FROM support_cost_per_ticket JOIN support_events USING (ticket_id) JOIN agents USING (agent_id)
GROUP BY ticket_id, agent_labor_cost
