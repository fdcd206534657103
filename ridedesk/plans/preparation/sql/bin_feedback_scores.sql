SELECT
    feedback_id,
    csat_score,
    CASE WHEN csat_score IS NOT NULL THEN least(greatest(csat_score, 1), 5) END AS clipped_score,
    csat_score IS DISTINCT FROM clipped_score AS was_clipped,
    ['negative', 'neutral', 'positive'][sign(clipped_score - 3) + 2] AS sentiment
FROM customer_feedback
