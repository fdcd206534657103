WITH observed (distribution, value) AS (
    SELECT 'invalid_csat_score', csat_score::VARCHAR
    FROM customer_feedback WHERE csat_score < 1 OR csat_score > 5
    UNION ALL SELECT 'experiment_group', experiment_group FROM experiment_assignments
    UNION ALL SELECT 'adjustment_type', adjustment_type FROM financial_adjustments
    UNION ALL SELECT 'agentless_event_type', event_type FROM support_events WHERE agent_id IS NULL
)
SELECT
    distribution,
    value,
    count(*) AS row_count,
    round_even(10000 * count(*) / sum(count(*)) OVER (PARTITION BY distribution), 0)::BIGINT * 0.01
        AS share_pct
FROM observed
GROUP BY distribution, value
