-- uses: ticket_facts
WITH tickets AS (
    SELECT
        issue_type,
        cost_units,
        if(parent_ticket_id IS NOT NULL, 'repeat', if(escalated = 1, 'escalated', 'smooth')) AS kind
    FROM ticket_facts
)
SELECT
    issue_type,
    count(*) AS support_tickets,
    sum(cost_units) / 6e5 AS support_cost,
    count(*) FILTER (kind = 'repeat') AS repeat_tickets,
    sum(if(kind = 'repeat', cost_units, 0)) / 6e5 AS repeat_cost,
    count(*) FILTER (kind = 'escalated') AS escalated_tickets,
    (
        sum(if(kind = 'escalated', cost_units, 0))
        - escalated_tickets * avg(cost_units) FILTER (kind = 'smooth')
    ) / 6e5 AS escalation_premium,
    (repeat_cost + escalation_premium) / nullif(support_cost, 0) AS avoidable_share
FROM tickets
GROUP BY issue_type
