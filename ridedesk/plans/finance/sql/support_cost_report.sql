-- uses: ticket_facts
SELECT
    r.ride_type,
    count(DISTINCT r.trip_id) AS total_trips,
    round(coalesce(sum(cost_units), 0) // 600 * 0.001, 2) AS total_support_cost,
    round(1000 * coalesce(sum(cost_units), 0) // (600 * total_trips) * 0.001, 2)
        AS support_cost_per_1000_trips
FROM trips r LEFT JOIN ticket_facts USING (trip_id)
GROUP BY r.ride_type
