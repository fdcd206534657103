-- uses: first_adjustments
SELECT
    created_at::DATE AS created_date,
    adjustment_type,
    currency,
    count(*) AS adjustments,
    coalesce(sum(amount), 0) AS total_amount
FROM first_adjustments
GROUP BY ALL
