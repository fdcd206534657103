-- uses: table_row_counts
WITH filled AS (
    SELECT 'riders' AS table_name, count(COLUMNS(*)) FROM riders
    UNION ALL BY NAME SELECT 'agents' AS table_name, count(COLUMNS(*)) FROM agents
    UNION ALL BY NAME SELECT 'trips' AS table_name, count(COLUMNS(*)) FROM trips
    UNION ALL BY NAME SELECT 'support_tickets' AS table_name, count(COLUMNS(*)) FROM support_tickets
    UNION ALL BY NAME SELECT 'support_events' AS table_name, count(COLUMNS(*)) FROM support_events
    UNION ALL BY NAME
    SELECT 'financial_adjustments' AS table_name, count(COLUMNS(*)) FROM financial_adjustments
    UNION ALL BY NAME
    SELECT 'customer_feedback' AS table_name, count(COLUMNS(*)) FROM customer_feedback
    UNION ALL BY NAME
    SELECT 'experiment_assignments' AS table_name, count(COLUMNS(*)) FROM experiment_assignments
)
SELECT table_name, column_name, row_count - filled_rows AS null_count, row_count
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE filled_rows)
JOIN table_row_counts USING (table_name)
WHERE filled_rows < row_count
