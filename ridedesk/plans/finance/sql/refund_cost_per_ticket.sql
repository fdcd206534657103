-- uses: first_adjustments, ticket_facts
WITH totals (scope, ride_type, support_tickets, total_refund_cost) AS (
    SELECT 'ride_type', ride_type, count(*), sum(refunds)
    FROM ticket_facts WHERE on_trip GROUP BY ride_type
    UNION ALL
    SELECT 'overall', NULL, (SELECT count(*) FROM support_tickets), coalesce(sum(amount), 0)
    FROM first_adjustments WHERE adjustment_type = 'refund'
)
SELECT
    *,
    round((1000 * total_refund_cost)::HUGEINT // nullif(support_tickets, 0) * 0.001, 2)
        AS refund_cost_per_ticket
FROM totals
