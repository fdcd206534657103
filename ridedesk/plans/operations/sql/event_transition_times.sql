WITH neighbours AS (
    SELECT
        ticket_id,
        issue_type,
        event_type AS from_type,
        lead(event_type) OVER steps AS to_type,
        agent_id <> lead(agent_id) OVER steps AS handed_over,
        (epoch_us(lead(event_time) OVER steps) - epoch_us(event_time)) / 6e7 AS wait
    FROM support_events JOIN support_tickets USING (ticket_id)
    WHERE event_time IS NOT NULL
    WINDOW steps AS (PARTITION BY ticket_id ORDER BY event_time, event_id)
)
SELECT
    issue_type, from_type, to_type,
    count(*) AS transitions,
    count(DISTINCT ticket_id) AS tickets,
    count(*) FILTER (handed_over) AS handovers,
    avg(wait) AS avg_wait_minutes,
    max(wait) AS max_wait_minutes
FROM neighbours
WHERE wait IS NOT NULL
GROUP BY ALL
