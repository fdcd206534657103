WITH broken AS (
    SELECT *, 'completed_state' AS rule FROM trips
    WHERE trip_status = 'completed'
      AND NOT (started_at IS NOT NULL AND completed_at IS NOT NULL AND cancelled_at IS NULL)
    UNION ALL
    SELECT *, 'completed_order' FROM trips
    WHERE trip_status = 'completed' AND started_at NOT BETWEEN requested_at AND completed_at
    UNION ALL
    SELECT *, 'cancelled_state' FROM trips
    WHERE trip_status = 'cancelled' AND NOT (cancelled_at IS NOT NULL AND completed_at IS NULL)
)
SELECT trip_id, rule, trip_status, requested_at, started_at, completed_at, cancelled_at FROM broken
