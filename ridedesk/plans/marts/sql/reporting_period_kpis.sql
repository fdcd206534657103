-- uses: mart_ticket_performance
SELECT
    period_type,
    date_trunc(period_type, r.requested_at)::DATE AS period_start,
    r.ride_type,
    count(DISTINCT r.trip_id) AS eligible_trips,
    count(ticket_id) AS support_tickets,
    count(ticket_id) * 1000 / eligible_trips AS contacts_per_1000_trips,
    coalesce(sum(total_support_cost), 0)::DOUBLE * 1000 / eligible_trips AS cost_per_1000_trips,
    avg(refund_cost + appeasement_cost) AS refund_and_credit_per_ticket,
    avg(was_escalated) AS escalation_rate,
    avg(resolution_minutes) AS avg_resolution_minutes,
    avg(csat_satisfied) AS csat_rate,
    avg(had_repeat_contact) FILTER (parent_ticket_id IS NULL AND resolution_minutes IS NOT NULL)
        AS repeat_contact_rate,
    avg((was_escalated + had_repeat_contact = 0)::INT) FILTER (
        parent_ticket_id IS NULL AND resolution_minutes IS NOT NULL AND status = 'resolved'
    ) AS fcr_rate
FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS period_type FROM trips) r
LEFT JOIN mart_ticket_performance t ON t.trip_id = r.trip_id
WHERE r.requested_at IS NOT NULL AND r.trip_status IN ('completed', 'cancelled')
GROUP BY 1, 2, 3
