SELECT 'riders' AS table_name, count(*) AS row_count, 4 AS column_count FROM riders
UNION ALL SELECT 'agents', count(*), 6 FROM agents
UNION ALL SELECT 'trips', count(*), 11 FROM trips
UNION ALL SELECT 'support_tickets', count(*), 11 FROM support_tickets
UNION ALL SELECT 'support_events', count(*), 7 FROM support_events
UNION ALL SELECT 'financial_adjustments', count(*), 8 FROM financial_adjustments
UNION ALL SELECT 'customer_feedback', count(*), 6 FROM customer_feedback
UNION ALL SELECT 'experiment_assignments', count(*), 6 FROM experiment_assignments
