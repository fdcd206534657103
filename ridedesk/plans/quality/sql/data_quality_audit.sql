-- uses: duplicate_adjustment_ids, faulty_tickets, orphan_support_events, inconsistent_trips
-- uses: suspect_adjustments, assignment_eligibility_audit
SELECT 1 AS check_no, coalesce(sum(duplicate_num - 1), 0)::BIGINT AS issue_count
FROM duplicate_adjustment_ids
UNION ALL SELECT 2, count(*) FROM faulty_tickets WHERE rule = 'missing_trip'
UNION ALL SELECT 3, count(*) FROM faulty_tickets WHERE rule = 'unknown_trip'
UNION ALL SELECT 4, count(ticket_id) FROM orphan_support_events
UNION ALL SELECT 5, count(*) FROM faulty_tickets WHERE rule = 'resolved_before_opened'
UNION ALL SELECT 6, count(*) FROM customer_feedback WHERE csat_score < 1 OR csat_score > 5
UNION ALL SELECT 7, count(*) FROM faulty_tickets WHERE rule = 'own_parent'
UNION ALL SELECT 8, count(parent_ticket_id) FROM support_tickets
UNION ALL SELECT 9, count(*) FROM inconsistent_trips WHERE rule = 'completed_state'
UNION ALL SELECT 10, count(*) FROM inconsistent_trips WHERE rule = 'completed_order'
UNION ALL SELECT 11, count(*) FROM inconsistent_trips WHERE rule = 'cancelled_state'
UNION ALL SELECT 12, count(*) FROM customer_feedback ANTI JOIN support_tickets USING (ticket_id)
UNION ALL SELECT 13, count(*) FROM customer_feedback ANTI JOIN riders USING (rider_id)
UNION ALL SELECT 14, count(*) FROM assignment_eligibility_audit WHERE finding = 'invalid_ticket'
UNION ALL SELECT 15, count(*) FROM assignment_eligibility_audit WHERE finding = 'before_launch'
UNION ALL SELECT 17, count(*) FROM assignment_eligibility_audit WHERE finding = 'invalid_group'
UNION ALL SELECT 18, count(*) FROM suspect_adjustments WHERE invalid_ticket
UNION ALL SELECT 19, count(*) FROM suspect_adjustments WHERE invalid_trip
UNION ALL SELECT 21, count(*) FROM suspect_adjustments WHERE not_positive
UNION ALL SELECT 22, count(*) FROM suspect_adjustments WHERE above_fare
UNION ALL SELECT 23, count(agent_id) FROM support_events ANTI JOIN agents USING (agent_id)
UNION ALL SELECT 24, count(*) FROM faulty_tickets WHERE rule = 'invalid_initial_agent'
UNION ALL SELECT 25, count(*) FROM assignment_eligibility_audit WHERE finding = 'ineligible_issue'
UNION ALL SELECT 26, count(*) FROM assignment_eligibility_audit WHERE finding = 'not_av'
UNION ALL SELECT 27, count(*) FROM assignment_eligibility_audit WHERE finding = 'no_trip'
