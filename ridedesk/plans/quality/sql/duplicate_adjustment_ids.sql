SELECT
    adjustment_id,
    count(*) AS duplicate_num,
    count(DISTINCT a) AS versions,
    min(created_at) AS first_created_at,
    max(created_at) AS last_created_at
FROM financial_adjustments a
GROUP BY adjustment_id
HAVING duplicate_num > 1
