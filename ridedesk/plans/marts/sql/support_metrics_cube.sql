-- uses: mart_ticket_performance
SELECT
    grouping(city, ride_type, issue_type, channel, priority, was_escalated)::INT AS rolled_up,
    city, ride_type, issue_type, channel, priority, was_escalated,
    count(*) AS support_tickets,
    avg(was_escalated) AS escalation_rate,
    avg(had_repeat_contact) FILTER (parent_ticket_id IS NULL) AS repeat_contact_rate,
    avg(resolution_minutes) AS avg_resolution_minutes,
    avg(csat_satisfied) AS csat_rate,
    sum(total_support_cost) AS total_support_cost
FROM mart_ticket_performance
GROUP BY CUBE (city, ride_type, issue_type, channel, priority, was_escalated)
HAVING count(*) > 0
