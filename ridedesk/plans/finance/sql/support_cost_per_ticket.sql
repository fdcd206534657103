-- uses: ticket_facts
SELECT
    ticket_id,
    trip_id,
    round(labor_units // 600 * 0.001, 2) AS agent_labor_cost,
    refunds AS refund_cost,
    credits AS appeasement_cost,
    round((labor_units + ((refunds + credits) * 600000)::HUGEINT) // 600 * 0.001, 2)
        AS total_support_cost
FROM ticket_facts
