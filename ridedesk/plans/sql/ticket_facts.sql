-- uses: first_adjustments, strict_repeats
-- Everything known about each ticket. Costs are whole units of 1/600,000 dollar and times whole
-- microseconds, so that `round(x // y * 0.001, 2)` rounds their quotients exactly.
SELECT
    t.*,
    r.trip_id IS NOT NULL AS on_trip,
    r.city, r.ride_type, r.requested_at, r.trip_status, r.fare_amount, r.distance_km,
    if(t.resolved_at >= t.opened_at, epoch_us(t.resolved_at) - epoch_us(t.opened_at), NULL)
        AS micros,
    EXISTS (FROM support_events e WHERE e.ticket_id = t.ticket_id AND escalation_flag)::INT
        AS escalated,
    EXISTS (FROM support_tickets c WHERE c.parent_ticket_id = t.ticket_id)::INT AS has_child,
    EXISTS (FROM strict_repeats c WHERE c.parent_ticket_id = t.ticket_id)::INT AS repeated,
    (
        SELECT coalesce(sum(handling_minutes), 0)
        FROM support_events e
        WHERE e.ticket_id = t.ticket_id
    ) AS handling,
    labor_units,
    a.refunds,
    a.credits,
    a.adjustments,
    labor_units + (a.adjustments * 600000)::HUGEINT AS cost_units,
    (
        SELECT arg_max(csat_score, feedback_id)
        FROM customer_feedback f
        WHERE f.ticket_id = t.ticket_id AND csat_score BETWEEN 1 AND 5
    ) AS last_score
FROM support_tickets t
LEFT JOIN trips r ON r.trip_id = t.trip_id
JOIN LATERAL (
    SELECT
        coalesce(sum(amount) FILTER (adjustment_type = 'refund'), 0) AS refunds,
        coalesce(sum(amount) FILTER (adjustment_type = 'appeasement_credit'), 0) AS credits,
        coalesce(sum(amount), 0) AS adjustments
    FROM first_adjustments x
    WHERE x.ticket_id = t.ticket_id
) a ON true
JOIN LATERAL (
    SELECT coalesce(sum((handling_minutes * 100)::HUGEINT * (cost_per_hour * 100)::HUGEINT), 0)
    FROM support_events e JOIN agents USING (agent_id)
    WHERE e.ticket_id = t.ticket_id
) labor (labor_units) ON true
