-- uses: upsert_ticket_updates, mart_ticket_performance, first_adjustments
-- A mart row depends on its ticket's own columns and, through the repeat flag, on its children.
WITH refreshed AS (
    SELECT
        * EXCLUDE last_update_id,
        EXISTS (
            FROM upsert_ticket_updates c
            WHERE c.parent_ticket_id = t.ticket_id
              AND c.rider_id = t.rider_id AND c.issue_type = t.issue_type
              AND epoch_us(c.opened_at) - epoch_us(t.resolved_at) BETWEEN 0 AND 168 * 3600000000
        )::INT AS had_repeat_contact
    FROM upsert_ticket_updates t
),
changed AS (
    FROM refreshed
    EXCEPT
    SELECT t.*, had_repeat_contact
    FROM support_tickets t JOIN mart_ticket_performance USING (ticket_id)
),
money (ticket_id, units) AS (
    SELECT ticket_id, (handling_minutes * 100)::HUGEINT * (cost_per_hour * 100)::HUGEINT
    FROM support_events JOIN agents USING (agent_id)
    UNION ALL
    SELECT ticket_id, (amount * 600000)::HUGEINT
    FROM first_adjustments WHERE adjustment_type IN ('refund', 'appeasement_credit')
)
SELECT
    ticket_id,
    if(ticket_id IN (SELECT ticket_id FROM support_tickets), 'updated', 'inserted') AS change_type,
    trip_id, ride_type, issue_type, status, had_repeat_contact,
    if(resolved_at >= opened_at, epoch_us(resolved_at) - epoch_us(opened_at), NULL) / 6e7
        AS resolution_minutes,
    (
        SELECT round(coalesce(sum(units), 0) // 600 * 0.001, 2)
        FROM money m WHERE m.ticket_id = changed.ticket_id
    ) AS total_support_cost
FROM changed LEFT JOIN trips USING (trip_id)
