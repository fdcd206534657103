-- uses: ticket_facts
WITH ranked AS (
    SELECT
        round(cost_units // 600 * 0.001, 2) AS cost,
        ((row_number() OVER (ORDER BY cost_units DESC) - 1) * 100 // count(*) OVER () + 1)::INT
            AS cost_percentile
    FROM ticket_facts
)
SELECT
    cost_percentile,
    count(*) AS support_tickets,
    min(cost) AS min_cost,
    max(cost) AS max_cost,
    sum(cost) AS total_cost,
    sum(sum(cost)) OVER (ORDER BY cost_percentile)::DOUBLE / nullif(sum(sum(cost)) OVER (), 0)
        AS cumulative_cost_share
FROM ranked
GROUP BY cost_percentile
