-- uses: ticket_facts
WITH months AS (
    SELECT
        r.ride_type,
        date_trunc('month', r.requested_at)::DATE AS month_start,
        count(ticket_id) / count(DISTINCT r.trip_id) AS contacts,
        coalesce(avg(labor_units) / 6e5, 0) AS labor,
        coalesce(avg(adjustments), 0) AS paid
    FROM trips r LEFT JOIN ticket_facts USING (trip_id)
    WHERE r.requested_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    m.ride_type,
    m.month_start,
    m.contacts AS tickets_per_trip,
    m.labor AS labor_per_ticket,
    m.paid AS adjustments_per_ticket,
    m.contacts * (m.labor + m.paid) - p.contacts * (p.labor + p.paid) AS cost_per_trip_change,
    (m.contacts - p.contacts) * (p.labor + p.paid) AS contact_effect,
    (m.labor - p.labor) * m.contacts AS labor_effect,
    (m.paid - p.paid) * m.contacts AS adjustment_effect
FROM months m
LEFT JOIN months p
    ON p.ride_type IS NOT DISTINCT FROM m.ride_type
    AND p.month_start + INTERVAL 1 MONTH = m.month_start
