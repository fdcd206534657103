WITH days AS (
    SELECT
        city,
        ride_type,
        requested_at::DATE AS trip_date,
        count(DISTINCT trip_id) AS trips,
        count(ticket_id) AS support_contacts
    FROM trips LEFT JOIN support_tickets USING (trip_id)
    WHERE requested_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    1000 * support_contacts / trips AS contacts_per_1000_trips,
    (sum(trips) OVER last_week)::BIGINT AS trips_7d,
    (sum(support_contacts) OVER last_week)::BIGINT AS contacts_7d,
    1000 * contacts_7d / trips_7d AS contacts_per_1000_trips_7d
FROM days
WINDOW last_week AS (
    PARTITION BY city, ride_type ORDER BY trip_date RANGE INTERVAL 6 DAYS PRECEDING
)
