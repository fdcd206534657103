-- uses: duplicate_adjustment_ids, faulty_tickets, orphan_support_events
SELECT
    'duplicate_adjustment_ids' AS check_name,
    coalesce(sum(duplicate_num - 1), 0)::BIGINT AS issue_count
FROM duplicate_adjustment_ids
UNION ALL SELECT 'tickets_missing_trip_id', count(*) FROM faulty_tickets WHERE rule = 'missing_trip'
UNION ALL SELECT 'tickets_unknown_trip', count(*) FROM faulty_tickets WHERE rule = 'unknown_trip'
UNION ALL SELECT 'orphan_support_events', count(*) FROM orphan_support_events
UNION ALL SELECT 'tickets_resolved_before_opened', count(*)
    FROM faulty_tickets WHERE rule = 'resolved_before_opened'
UNION ALL SELECT 'invalid_csat_scores', count(*)
    FROM customer_feedback WHERE (csat_score BETWEEN 1 AND 5) IS NOT TRUE
