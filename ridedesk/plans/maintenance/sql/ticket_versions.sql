-- The loaded row and the changes of each ticket, numbered in order.
SELECT
    *,
    row_number() OVER (PARTITION BY ticket_id ORDER BY update_id NULLS FIRST)::INT AS version_no,
    version_no = count(*) OVER (PARTITION BY ticket_id) AS is_current
FROM (
    FROM support_tickets UNION ALL BY NAME SELECT DISTINCT * EXCLUDE changed_at FROM ticket_updates
)
