-- uses: mart_experiment_performance
SELECT
    assigned_at::DATE - (isodow(assigned_at) - 1)::INT AS week_start,
    experiment_group,
    count(*) AS tickets,
    sum(count(*)) OVER (PARTITION BY experiment_group ORDER BY week_start)::BIGINT
        AS tickets_to_date,
    avg(csat_satisfied) AS csat_rate,
    avg(had_repeat_contact) AS repeat_contact_rate,
    avg(was_escalated) AS escalation_rate,
    avg(resolution_minutes) AS avg_resolution_minutes,
    avg(total_handling_minutes) AS avg_handling_minutes,
    avg(total_support_cost) AS avg_support_cost
FROM mart_experiment_performance
WHERE experiment_group IN ('Control', 'Treatment') AND assigned_at IS NOT NULL
GROUP BY week_start, experiment_group
