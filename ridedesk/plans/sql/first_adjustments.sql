-- The version of each adjustment that counts.
SELECT *
FROM financial_adjustments
QUALIFY row_number() OVER (PARTITION BY adjustment_id ORDER BY created_at) = 1
