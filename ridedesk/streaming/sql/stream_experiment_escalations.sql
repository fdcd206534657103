SELECT
    assigned_at::DATE AS assigned_date,
    experiment_group,
    count(DISTINCT assignment_id) AS assignments,
    count(DISTINCT assignment_id) FILTER (escalation_flag) AS escalated,
    escalated / assignments AS escalation_rate,
    coalesce(sum(handling_minutes), 0) AS handling_minutes
FROM experiment_assignments LEFT JOIN support_events USING (ticket_id)
WHERE ticket_id IS NOT NULL AND assigned_at IS NOT NULL
  AND experiment_group IN ('Control', 'Treatment')
GROUP BY 1, 2
