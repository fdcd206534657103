-- uses: mart_experiment_performance, ticket_facts
SELECT
    experiment_group,
    count(*) AS tickets,
    round_even(10000 * sum(was_escalated) / count(*), 0)::BIGINT * 0.01 AS escalation_rate_pct,
    round_even(10000 * sum(had_repeat_contact) / count(*), 0)::BIGINT * 0.01
        AS repeat_contact_rate_pct,
    round_even(10000 * sum(csat_satisfied) / count(csat_satisfied), 0)::BIGINT * 0.01
        AS csat_rate_pct,
    round_even(sum(micros) / (600000 * count(micros)), 0)::BIGINT * 0.01 AS avg_resolution_minutes,
    round_even((100 * sum(handling))::BIGINT / count(*), 0)::BIGINT * 0.01 AS avg_handling_minutes,
    round_even(100 * sum(csat_score) / count(csat_score), 0)::BIGINT * 0.01 AS avg_csat_score,
    avg(total_support_cost) AS avg_support_cost
FROM mart_experiment_performance JOIN ticket_facts USING (ticket_id)
WHERE experiment_group IS NOT NULL
GROUP BY experiment_group
