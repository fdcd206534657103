-- uses: ticket_facts
SELECT
    r.ride_type,
    count(DISTINCT r.trip_id) AS trips,
    count(ticket_id) AS support_tickets,
    round(1000000 * count(ticket_id) // count(DISTINCT r.trip_id) * 0.001, 2)
        AS contacts_per_1000_trips,
    round(100000 * sum(escalated) // count(escalated) * 0.001, 2) AS escalation_rate_pct,
    round(
        100000 * sum(has_child) FILTER (parent_ticket_id IS NULL)
            // count(has_child) FILTER (parent_ticket_id IS NULL) * 0.001,
        2
    ) AS repeat_contact_rate_pct,
    round(sum(micros) // (60000 * count(micros)) * 0.001, 2) AS avg_resolution_minutes
FROM trips r LEFT JOIN ticket_facts USING (trip_id)
GROUP BY r.ride_type
