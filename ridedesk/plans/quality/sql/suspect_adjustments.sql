SELECT
    a.adjustment_id, a.ticket_id, a.trip_id, a.adjustment_type, a.amount, a.created_at,
    r.fare_amount,
    (a.amount <= 0) IS TRUE AS not_positive,
    (a.adjustment_type = 'refund' AND a.amount > r.fare_amount) IS TRUE AS above_fare,
    t.ticket_id IS NULL AS invalid_ticket,
    r.trip_id IS NULL AS invalid_trip
FROM financial_adjustments a
LEFT JOIN trips r ON r.trip_id = a.trip_id
LEFT JOIN support_tickets t ON t.ticket_id = a.ticket_id
WHERE not_positive OR above_fare OR invalid_ticket OR invalid_trip
