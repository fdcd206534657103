-- uses: first_adjustments
SELECT
    currency,
    adjustment_type,
    CASE
        WHEN coalesce(a.reason, '') = '' THEN '(none)'
        WHEN regexp_full_match(a.reason, '[a-z][a-z0-9_]*') AND length(a.reason) <= 64 THEN a.reason
        ELSE '(free text)'
    END AS reason,
    count(*) AS adjustments,
    coalesce(sum(amount), 0) AS total_amount,
    total_amount::DOUBLE / nullif(sum(sum(amount)) OVER (PARTITION BY currency), 0)
        AS share_of_currency
FROM first_adjustments a
GROUP BY 1, 2, 3
