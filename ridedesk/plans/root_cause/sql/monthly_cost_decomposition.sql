-- uses: ticket_facts
WITH months AS (
    SELECT
        r.ride_type,
        date_trunc('month', r.requested_at)::DATE AS month_start,
        count(DISTINCT r.trip_id) AS trips,
        coalesce(sum(cost_units), 0) / 6e5 AS support_cost,
        support_cost / count(DISTINCT r.trip_id) AS cost_per_trip
    FROM trips r LEFT JOIN ticket_facts USING (trip_id)
    WHERE r.requested_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    m.*,
    m.support_cost - p.support_cost AS cost_change,
    (m.trips - p.trips) * p.cost_per_trip AS volume_effect,
    (m.cost_per_trip - p.cost_per_trip) * m.trips AS unit_cost_effect
FROM months m
LEFT JOIN months p
    ON p.ride_type IS NOT DISTINCT FROM m.ride_type
    AND p.month_start + INTERVAL 1 MONTH = m.month_start
