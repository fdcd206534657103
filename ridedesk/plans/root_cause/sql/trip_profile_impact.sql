-- uses: ticket_facts
SELECT
    r.ride_type,
    CASE r.trip_status
        WHEN 'completed' THEN 'completed'
        WHEN 'cancelled' THEN if(r.started_at IS NULL, 'pre_start', 'in_trip')
        ELSE 'other'
    END AS stage,
    (5 * floor(r.distance_km / 5))::INT AS distance_from_km,
    count(DISTINCT r.trip_id) AS trips,
    count(DISTINCT t.trip_id) AS contacted_trips,
    count(ticket_id) AS support_tickets,
    coalesce(sum(refunds), 0) AS refund_cost,
    1000 * count(ticket_id) / count(DISTINCT r.trip_id) AS contacts_per_1000_trips
FROM trips r LEFT JOIN ticket_facts t ON t.trip_id = r.trip_id
GROUP BY ALL
