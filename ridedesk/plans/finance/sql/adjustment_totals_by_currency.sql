-- uses: first_adjustments
WITH marked AS (
    SELECT *, EXISTS (
        FROM first_adjustments o
        WHERE o.ticket_id = a.ticket_id AND o.currency IS DISTINCT FROM a.currency
    ) AS mixed
    FROM first_adjustments a
)
SELECT
    currency,
    count(*) AS adjustments,
    coalesce(sum(amount) FILTER (adjustment_type = 'refund'), 0) AS refund_amount,
    coalesce(sum(amount) FILTER (adjustment_type = 'appeasement_credit'), 0) AS appeasement_amount,
    coalesce(
        sum(amount) FILTER ((adjustment_type IN ('refund', 'appeasement_credit')) IS NOT TRUE), 0
    ) AS other_amount,
    coalesce(sum(amount), 0) AS total_amount,
    count(DISTINCT ticket_id) FILTER (mixed) AS mixed_tickets
FROM marked
GROUP BY currency
