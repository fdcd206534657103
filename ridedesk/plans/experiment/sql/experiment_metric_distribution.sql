-- uses: mart_experiment_performance
WITH amounts AS (
    SELECT
        experiment_group,
        COLUMNS(['resolution_minutes', 'total_handling_minutes', 'total_support_cost'])::DOUBLE
    FROM mart_experiment_performance
    WHERE experiment_group IN ('Control', 'Treatment')
),
described AS (
    SELECT
        metric,
        experiment_group,
        count(*) AS n,
        avg(value) AS mean,
        stddev_samp(value) AS std,
        min(value) AS minimum,
        quantile_cont(value, 0.25) AS p25,
        quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS p75,
        max(value) AS maximum
    FROM amounts UNPIVOT (value FOR metric IN (COLUMNS(* EXCLUDE experiment_group)))
    GROUP BY ALL
)
SELECT d.*, d.median - c.median AS median_difference
FROM described d LEFT JOIN described c ON c.metric = d.metric AND c.experiment_group = 'Control'
