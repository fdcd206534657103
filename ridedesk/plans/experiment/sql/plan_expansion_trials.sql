-- uses: mart_ticket_performance
WITH outcomes AS (
    SELECT
        ticket_id, ride_type, issue_type, parent_ticket_id, opened_at,
        unnest([
            'csat_satisfied', 'was_escalated', 'had_repeat_contact',
            'resolution_minutes', 'total_handling_minutes', 'total_support_cost'
        ]) AS metric,
        unnest([
            csat_satisfied, was_escalated, had_repeat_contact,
            resolution_minutes, total_handling_minutes, total_support_cost
        ]::DOUBLE[]) AS value
    FROM mart_ticket_performance
), found AS (
    SELECT
        metric,
        avg(value) FILTER (experiment_group = 'Control') AS control,
        avg(value) FILTER (experiment_group = 'Treatment') - control AS effect
    FROM outcomes JOIN experiment_assignments USING (ticket_id)
    GROUP BY metric
)
SELECT
    ride_type, issue_type, metric,
    count(value) AS n,
    avg(value) AS baseline,
    var_samp(value) AS variance,
    baseline * any_value(effect) / nullif(any_value(control), 0) AS target_effect,
    2 * (1.96 + 0.8416) ^ 2 * variance / nullif(target_effect ^ 2, 0) AS values_per_arm,
    2 * values_per_arm * 181 / nullif(n, 0) AS trial_days
FROM outcomes LEFT JOIN found USING (metric) ANTI JOIN experiment_assignments USING (ticket_id)
WHERE opened_at::DATE BETWEEN '2026-01-01' AND '2026-06-30'
    AND ride_type IS NOT NULL AND issue_type IS NOT NULL AND parent_ticket_id IS NULL
    AND NOT (ride_type = 'AV' AND issue_type IN (
        'pickup_issue', 'vehicle_access_issue', 'trip_status_issue', 'cancellation_issue'
    ))
GROUP BY 1, 2, 3
