WITH money (source, ticket_id, units, delivery) AS (
    SELECT
        'adjustment', ticket_id, (amount * 600000)::HUGEINT,
        row_number() OVER (PARTITION BY adjustment_id ORDER BY created_at)
    FROM financial_adjustments
    UNION ALL
    SELECT 'labor', ticket_id, (handling_minutes * 100)::HUGEINT * (cost_per_hour * 100)::HUGEINT, 1
    FROM support_events JOIN agents USING (agent_id)
)
SELECT
    source,
    CASE
        WHEN delivery > 1 THEN 'duplicate'
        WHEN t.ticket_id IS NULL THEN 'no_ticket'
        WHEN r.trip_id IS NULL THEN 'no_trip'
        ELSE 'attributed'
    END AS bucket,
    count(*) AS row_count,
    round(coalesce(sum(units), 0) // 600 * 0.001, 2) AS amount
FROM money m
LEFT JOIN support_tickets t ON t.ticket_id = m.ticket_id
LEFT JOIN trips r ON r.trip_id = t.trip_id
GROUP BY ALL
