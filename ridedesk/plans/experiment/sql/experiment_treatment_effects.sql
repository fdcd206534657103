-- uses: mart_experiment_performance
WITH arms AS (
    SELECT
        experiment_group,
        count(assignment_id)::DOUBLE AS tickets,
        avg(was_escalated) AS escalation_rate,
        avg(had_repeat_contact) AS repeat_contact_rate,
        avg(resolution_minutes) AS avg_resolution_minutes,
        avg(total_handling_minutes) AS avg_handling_minutes,
        avg(total_support_cost) AS avg_support_cost,
        avg(csat_score) AS avg_csat_score,
        avg(csat_satisfied) AS csat_rate
    FROM (VALUES ('Control'), ('Treatment')) arm (experiment_group)
    LEFT JOIN mart_experiment_performance USING (experiment_group)
    GROUP BY experiment_group
)
SELECT
    metric,
    max(value) FILTER (experiment_group = 'Control') AS control,
    max(value) FILTER (experiment_group = 'Treatment') AS treatment,
    treatment - control AS absolute_difference,
    100 * absolute_difference / nullif(control, 0) AS relative_change_pct
FROM arms UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE experiment_group)))
GROUP BY metric
