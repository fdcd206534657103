-- uses: mart_ticket_performance, mart_trip_support_performance, mart_experiment_performance
SELECT
    'mart_ticket_performance' AS mart_name,
    count(*) AS row_count,
    29 AS column_count,
    coalesce(sum(total_support_cost), 0) AS total_support_cost
FROM mart_ticket_performance
UNION ALL
SELECT 'mart_trip_support_performance', count(*), 27, coalesce(sum(total_support_cost), 0)
FROM mart_trip_support_performance
UNION ALL
SELECT 'mart_experiment_performance', count(*), 24, coalesce(sum(total_support_cost), 0)
FROM mart_experiment_performance
