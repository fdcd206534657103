-- uses: first_adjustments
SELECT
    ticket_id,
    coalesce(sum(amount) FILTER (adjustment_type = 'refund'), 0) AS refund_cost,
    coalesce(sum(amount) FILTER (adjustment_type = 'appeasement_credit'), 0) AS appeasement_cost,
    refund_cost + appeasement_cost AS total_adjustment_cost,
    coalesce(sum(amount), 0) AS adjustment_cost
FROM first_adjustments
GROUP BY ticket_id
