-- uses: mart_ticket_performance
SELECT
    a.* EXCLUDE eligibility_flag,
    trip_id, rider_id, city, ride_type, issue_type, channel, priority, was_escalated,
    had_repeat_contact, resolution_minutes, total_handling_minutes, agent_labor_cost, refund_cost,
    appeasement_cost, total_support_cost, csat_score, csat_satisfied, missing_trip_flag,
    invalid_resolution_time_flag
FROM experiment_assignments a JOIN mart_ticket_performance USING (ticket_id)
