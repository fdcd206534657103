-- uses: profile_tables, referential_integrity_report, faulty_tickets, inconsistent_trips
-- uses: suspect_adjustments, assignment_eligibility_audit
WITH rules (table_name, check_name) AS (
    SELECT 'trips', unnest(['completed_state', 'completed_order', 'cancelled_state'])
    UNION ALL
    SELECT 'support_tickets', unnest(['resolved_before_opened', 'own_parent', 'repeat_ticket'])
    UNION ALL SELECT 'customer_feedback', unnest(['score_off_scale', 'missing_score'])
    UNION ALL SELECT 'financial_adjustments', unnest(['not_positive', 'above_fare'])
    UNION ALL SELECT 'experiment_assignments', unnest([
        'invalid_ticket', 'before_launch', 'invalid_group', 'ineligible_issue', 'no_trip', 'not_av',
        'ride_type_missing'
    ])
),
violations (rule) AS (
    SELECT rule FROM inconsistent_trips
    UNION ALL SELECT rule FROM faulty_tickets
    UNION ALL SELECT 'repeat_ticket' FROM support_tickets WHERE parent_ticket_id IS NOT NULL
    UNION ALL SELECT 'score_off_scale' FROM customer_feedback WHERE csat_score < 1 OR csat_score > 5
    UNION ALL SELECT 'missing_score' FROM customer_feedback WHERE csat_score IS NULL
    UNION ALL SELECT 'not_positive' FROM suspect_adjustments WHERE not_positive
    UNION ALL SELECT 'above_fare' FROM suspect_adjustments WHERE above_fare
    UNION ALL SELECT finding FROM assignment_eligibility_audit
)
SELECT *, (SELECT count(*) FROM violations WHERE rule = check_name) AS issue_count FROM rules
UNION ALL SELECT table_name, 'duplicate_keys', duplicate_keys FROM profile_tables
UNION ALL
SELECT child_table, 'missing_' || child_column, null_rows FROM referential_integrity_report
UNION ALL
SELECT child_table, 'unknown_' || child_column, orphan_rows FROM referential_integrity_report
