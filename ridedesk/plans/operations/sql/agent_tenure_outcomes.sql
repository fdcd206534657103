-- uses: ticket_facts
WITH answers AS (
    SELECT ticket_id, count(*) AS given, count(*) FILTER (csat_score >= 4) AS satisfied
    FROM customer_feedback
    WHERE csat_score BETWEEN 1 AND 5
    GROUP BY ticket_id
)
SELECT
    support_team,
    floor(tenure_months / 12)::INT AS tenure_years,
    count(DISTINCT agent_id) AS agents,
    count(*) AS support_tickets,
    avg(escalated) AS escalation_rate,
    avg(handling) AS avg_handling_minutes,
    avg(micros) / 6e7 AS avg_resolution_minutes,
    sum(satisfied) / sum(given) AS csat_rate
FROM ticket_facts
JOIN agents ON agent_id = initial_agent_id
LEFT JOIN answers USING (ticket_id)
GROUP BY ALL
