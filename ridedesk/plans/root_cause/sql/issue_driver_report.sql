-- uses: ticket_facts
SELECT
    ride_type,
    issue_type,
    count(*) AS support_tickets,
    round(100000 * count(*) // sum(count(*)) OVER (PARTITION BY ride_type) * 0.001, 2)
        AS pct_of_ride_type_tickets,
    round(100000 * sum(escalated) // count(*) * 0.001, 2) AS escalation_rate_pct,
    round(
        100000 * sum(has_child) FILTER (parent_ticket_id IS NULL)
            // count(*) FILTER (parent_ticket_id IS NULL) * 0.001,
        2
    ) AS repeat_contact_rate_pct,
    round(sum(micros) // (60000 * count(micros)) * 0.001, 2) AS avg_resolution_minutes,
    round(sum(micros) FILTER (micros > 0) // (60000 * count(*) FILTER (micros > 0)) * 0.001, 2)
        AS avg_positive_resolution_minutes,
    round(sum(cost_units) // 600 * 0.001, 2) AS total_support_cost,
    round(sum(cost_units) // (600 * count(*)) * 0.001, 2) AS avg_support_cost
FROM ticket_facts
WHERE on_trip
GROUP BY ride_type, issue_type
