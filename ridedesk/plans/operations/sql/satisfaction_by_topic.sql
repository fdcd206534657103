SELECT
    ride_type,
    feedback_category,
    count(*) AS responses,
    count(*) FILTER (csat_score >= 4) AS satisfied,
    avg(csat_score) AS avg_csat_score,
    satisfied / responses AS csat_rate,
    (responses - satisfied)
        / nullif(sum(count(*) FILTER (csat_score < 4)) OVER (PARTITION BY ride_type), 0)
        AS dissatisfied_share
FROM customer_feedback
LEFT JOIN support_tickets USING (ticket_id)
LEFT JOIN trips USING (trip_id)
WHERE csat_score BETWEEN 1 AND 5
GROUP BY ride_type, feedback_category
