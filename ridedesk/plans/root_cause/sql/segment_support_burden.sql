-- uses: ticket_facts
WITH per_rider AS (
    SELECT
        customer_segment,
        home_city,
        (SELECT count(*) FROM trips t WHERE t.rider_id = r.rider_id) AS rides,
        (SELECT count(*) FROM support_tickets t WHERE t.rider_id = r.rider_id) AS contacts,
        (SELECT sum(adjustments) FROM ticket_facts t WHERE t.rider_id = r.rider_id) AS paid
    FROM riders r
)
SELECT
    customer_segment,
    home_city,
    count(*) AS riders,
    count(*) FILTER (rides >= 1) AS riding_riders,
    count(*) FILTER (contacts >= 1) AS contacting_riders,
    count(*) FILTER (contacts >= 2) AS multi_contact_riders,
    sum(rides)::BIGINT AS trips,
    sum(contacts)::BIGINT AS support_tickets,
    coalesce(sum(paid), 0) AS adjustment_cost,
    1000 * sum(contacts) / nullif(sum(rides), 0) AS contacts_per_1000_trips
FROM per_rider
GROUP BY ALL
