-- uses: table_row_counts
WITH distinct_counts (table_name, key_column, keys, whole_rows) AS (
    SELECT 'riders', 'rider_id', count(DISTINCT rider_id), count(DISTINCT t) FROM riders t
    UNION ALL
    SELECT 'agents', 'agent_id', count(DISTINCT agent_id), count(DISTINCT t) FROM agents t
    UNION ALL
    SELECT 'trips', 'trip_id', count(DISTINCT trip_id), count(DISTINCT t) FROM trips t
    UNION ALL
    SELECT 'support_tickets', 'ticket_id', count(DISTINCT ticket_id), count(DISTINCT t)
    FROM support_tickets t
    UNION ALL
    SELECT 'support_events', 'event_id', count(DISTINCT event_id), count(DISTINCT t)
    FROM support_events t
    UNION ALL
    SELECT 'financial_adjustments', 'adjustment_id',
        count(DISTINCT adjustment_id), count(DISTINCT t)
    FROM financial_adjustments t
    UNION ALL
    SELECT 'customer_feedback', 'feedback_id', count(DISTINCT feedback_id), count(DISTINCT t)
    FROM customer_feedback t
    UNION ALL
    SELECT 'experiment_assignments', 'assignment_id',
        count(DISTINCT assignment_id), count(DISTINCT t)
    FROM experiment_assignments t
)
SELECT
    table_name, key_column, row_count, column_count,
    row_count - keys AS duplicate_keys,
    row_count - whole_rows AS duplicate_rows
FROM distinct_counts JOIN table_row_counts USING (table_name)
