-- One letter per column: integer, decimal, boolean, or - for a type that never misfits.
SELECT * FROM (VALUES
    ('riders', '----', []),
    ('agents', '--id-b', ['tenure_months', 'cost_per_hour', 'active_flag']),
    ('trips', '---------dd', ['fare_amount', 'distance_km']),
    ('support_tickets', '-----------', []),
    ('support_events', '-----bd', ['escalation_flag', 'handling_minutes']),
    ('financial_adjustments', '----d---', ['amount']),
    ('customer_feedback', '---i--', ['csat_score']),
    ('experiment_assignments', '-----b', ['eligibility_flag'])
) layouts (source_table, kinds, checked_columns)
