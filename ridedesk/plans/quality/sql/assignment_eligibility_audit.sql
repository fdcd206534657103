SELECT * FROM (
    SELECT
        a.assignment_id,
        unnest([
            if(t.ticket_id IS NULL, 'invalid_ticket', NULL),
            if(a.assigned_at < DATE '2026-04-01', 'before_launch', NULL),
            if(a.experiment_group NOT IN ('Control', 'Treatment'), 'invalid_group', NULL),
            if(t.issue_type NOT IN (
                'pickup_issue', 'vehicle_access_issue', 'trip_status_issue', 'cancellation_issue'
            ), 'ineligible_issue', NULL),
            if(t.ticket_id IS NOT NULL AND r.trip_id IS NULL, 'no_trip', NULL),
            if(r.ride_type <> 'AV', 'not_av', NULL),
            if(r.trip_id IS NOT NULL AND r.ride_type IS NULL, 'ride_type_missing', NULL)
        ]) AS finding,
        a.ticket_id, t.trip_id, r.ride_type, t.issue_type
    FROM experiment_assignments a
    LEFT JOIN support_tickets t ON t.ticket_id = a.ticket_id
    LEFT JOIN trips r ON r.trip_id = t.trip_id
)
WHERE finding IS NOT NULL
