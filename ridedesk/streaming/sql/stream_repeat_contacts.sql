-- uses: strict_repeats
SELECT
    ticket_id, parent_ticket_id, rider_id, issue_type, opened_at,
    (epoch_us(opened_at) - epoch_us(parent_resolved_at)) / 36e8 AS hours_after_resolution
FROM strict_repeats
