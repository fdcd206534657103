-- uses: ticket_facts
WITH costs AS (
    SELECT
        city,
        issue_type,
        (SELECT count(*) FROM trips r WHERE r.city = t.city AND r.ride_type = 'AV') AS av_trips,
        (SELECT count(*) FROM trips r WHERE r.city = t.city AND r.ride_type = 'Traditional')
            AS traditional_trips,
        sum(if(ride_type = 'AV', cost_units, 0)) / 6e5 AS av_cost,
        sum(if(ride_type = 'AV', 0, cost_units)) / 6e5 AS traditional_cost
    FROM ticket_facts t
    WHERE ride_type IN ('AV', 'Traditional')
    GROUP BY city, issue_type
)
SELECT
    *,
    traditional_cost * av_trips / traditional_trips AS expected_av_cost,
    av_cost - expected_av_cost AS excess_cost
FROM costs
WHERE av_trips > 0 AND traditional_trips > 0
