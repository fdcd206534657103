-- uses: ticket_facts
SELECT
    r.ride_type,
    if(r.requested_at < DATE '2026-04-01', 'before', 'after') AS period,
    count(DISTINCT r.trip_id) AS trips,
    count(ticket_id) AS support_tickets,
    1000 * count(ticket_id) / count(DISTINCT r.trip_id) AS contacts_per_1000_trips,
    coalesce(sum(cost_units), 0) / 600 / count(DISTINCT r.trip_id) AS cost_per_1000_trips,
    avg(cost_units) / 6e5 AS cost_per_ticket,
    avg(escalated) AS escalation_rate,
    avg(micros) / 6e7 AS avg_resolution_minutes
FROM trips r LEFT JOIN ticket_facts USING (trip_id)
WHERE r.requested_at IS NOT NULL
GROUP BY ALL
