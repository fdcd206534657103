-- uses: ticket_facts
WITH observations AS (
    SELECT issue_type, if(status = 'resolved', micros, NULL) AS micros FROM ticket_facts
    UNION ALL BY NAME
    SELECT issue_type, (csat_score >= 4)::INT AS satisfied
    FROM customer_feedback JOIN support_tickets USING (ticket_id)
    WHERE csat_score BETWEEN 1 AND 5
)
SELECT
    issue_type,
    count(micros) AS resolved_tickets,
    round(sum(micros) // (60000 * count(micros)) * 0.001, 2) AS avg_resolution_minutes,
    count(satisfied) AS survey_responses,
    round(100000 * sum(satisfied) // count(satisfied) * 0.001, 2) AS csat_pct
FROM observations
GROUP BY issue_type
