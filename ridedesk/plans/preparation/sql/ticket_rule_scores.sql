-- uses: ticket_facts
WITH conditions AS (
    SELECT
        ticket_id,
        CASE
            WHEN issue_type = 'payment_issue' THEN 45
            WHEN issue_type = 'cancellation_issue' THEN 40
            WHEN issue_type = 'trip_status_issue' THEN 30
            WHEN issue_type IN ('pickup_issue', 'safety_concern') THEN 20
            WHEN issue_type IN ('dropoff_issue', 'vehicle_access_issue') THEN 18
            WHEN issue_type = 'route_issue' THEN 15
            WHEN issue_type = 'lost_item' THEN 5
            ELSE 8
        END AS base,
        if(priority IN ('high', 'urgent'), 1, 0) AS hard,
        escalated,
        if(parent_ticket_id IS NULL, 0, 1) AS again,
        if(micros > 360 * 60000000::BIGINT, 1, 0) AS slow
    FROM ticket_facts
)
SELECT
    ticket_id,
    least(75, base + 8 * hard + 5 * escalated + 7 * again + 5 * slow) / 100 AS refund_score,
    least(45, 3 + 10 * hard + 8 * escalated + 10 * again + 7 * slow) / 100 AS appeasement_score
FROM conditions
