-- uses: mart_ticket_performance
SELECT
    r.*,
    (count(ticket_id) > 0)::INT AS had_support_contact,
    count(ticket_id) AS support_ticket_count,
    count(*) FILTER (is_repeat_ticket = 0) AS primary_ticket_count,
    count(*) FILTER (is_repeat_ticket = 1) AS repeat_ticket_count,
    (count(*) FILTER (had_repeat_contact = 1) > 0)::INT AS had_repeat_contact,
    count(*) FILTER (was_escalated = 1) AS escalated_ticket_count,
    (count(*) FILTER (was_escalated = 1) > 0)::INT AS had_escalation,
    coalesce(sum(total_handling_minutes), 0) AS total_handling_minutes,
    avg(resolution_minutes) AS avg_resolution_minutes,
    coalesce(sum(COLUMNS('.*_cost$')), 0),
    count(csat_score) AS survey_response_count,
    count(*) FILTER (csat_score >= 4) AS satisfied_response_count,
    floor(avg(csat_score) + 0.5)::INT AS avg_csat_score
FROM trips r LEFT JOIN mart_ticket_performance t ON t.trip_id = r.trip_id
GROUP BY ALL
