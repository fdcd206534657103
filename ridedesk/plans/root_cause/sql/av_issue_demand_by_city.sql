SELECT
    city,
    issue_type,
    count(*) AS av_support_tickets,
    rank() OVER (PARTITION BY city ORDER BY count(*) DESC)::INT AS demand_rank
FROM support_tickets JOIN trips USING (trip_id)
WHERE ride_type = 'AV'
GROUP BY city, issue_type
