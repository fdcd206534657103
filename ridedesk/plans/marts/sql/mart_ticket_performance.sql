-- uses: ticket_facts, support_cost_per_ticket
SELECT
    ticket_id, t.trip_id, rider_id, parent_ticket_id, issue_type, channel, status, initial_agent_id,
    opened_at, resolved_at, priority, city, ride_type, trip_status, fare_amount, distance_km,
    (parent_ticket_id IS NOT NULL)::INT AS is_repeat_ticket,
    repeated AS had_repeat_contact,
    escalated AS was_escalated,
    micros / 6e7 AS resolution_minutes,
    handling AS total_handling_minutes,
    c.* EXCLUDE (ticket_id, trip_id),
    last_score AS csat_score,
    (last_score >= 4)::INT AS csat_satisfied,
    (t.trip_id IS NULL)::INT AS missing_trip_flag,
    ((resolved_at < opened_at) IS TRUE)::INT AS invalid_resolution_time_flag
FROM ticket_facts t JOIN support_cost_per_ticket c USING (ticket_id)
