-- uses: ticket_facts
WITH counts AS (
    SELECT
        (SELECT count(*) FROM trips) AS trips,
        count(*) FILTER (on_trip) AS contacts,
        count(micros) FILTER (parent_ticket_id IS NULL) AS eligible,
        count(micros) FILTER (parent_ticket_id IS NULL AND repeated = 1) AS repeats,
        count(*) AS tickets,
        count(*) FILTER (escalated = 1) AS escalations,
        (SELECT count(*) FROM customer_feedback WHERE csat_score BETWEEN 1 AND 5) AS answers,
        (SELECT count(*) FROM customer_feedback WHERE csat_score BETWEEN 4 AND 5) AS satisfied
    FROM ticket_facts
)
SELECT
    trips,
    contacts AS support_contacts,
    round(1000000 * contacts // nullif(trips, 0) * 0.001, 2) AS contacts_per_1000_trips,
    eligible AS eligible_primary_tickets,
    repeats AS repeated_tickets,
    round(100000 * repeats // nullif(eligible, 0) * 0.001, 2) AS repeat_contact_rate_pct,
    tickets AS support_tickets,
    escalations AS escalated_tickets,
    round(100000 * escalations // nullif(tickets, 0) * 0.001, 2) AS escalation_rate_pct,
    answers AS valid_responses,
    satisfied AS satisfied_responses,
    round(100000 * satisfied // nullif(answers, 0) * 0.001, 2) AS csat_pct
FROM counts
