-- uses: mart_experiment_performance
SELECT
    experiment_group,
    count(*) AS tickets,
    count(csat_score) AS responses,
    count(*) FILTER (csat_score >= 4) AS satisfied,
    responses / tickets AS response_rate,
    avg(csat_satisfied) AS satisfaction_rate
FROM mart_experiment_performance
WHERE experiment_group IS NOT NULL
GROUP BY experiment_group
