-- uses: mart_ticket_performance
WITH cases AS (
    SELECT
        *,
        refund_cost + appeasement_cost AS amount,
        json_array(issue_type, city, ride_type, channel, priority, was_escalated, is_repeat_ticket)
            ::VARCHAR AS kind
    FROM mart_ticket_performance
    WHERE resolution_minutes IS NOT NULL
), paid AS (
    SELECT
        *,
        (SELECT avg(csat_satisfied) FROM cases WHERE kind = c.kind AND amount <= 0) AS peers,
        csat_satisfied IS NOT NULL AS answered
    FROM cases c
    WHERE amount > 0
)
SELECT
    issue_type,
    count(*) AS compensated_tickets,
    sum(amount)::DECIMAL(18, 2) AS compensation_cost,
    count(csat_satisfied) AS answered_tickets,
    count(peers) FILTER (answered) AS matched_tickets,
    avg(csat_satisfied) FILTER (peers IS NOT NULL) AS csat_rate,
    avg(peers) FILTER (answered) AS peer_csat_rate,
    avg(amount) FILTER (answered AND peers IS NOT NULL) AS avg_compensation
FROM paid
GROUP BY issue_type
