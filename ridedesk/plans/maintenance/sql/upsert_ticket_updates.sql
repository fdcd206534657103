-- uses: ticket_versions
SELECT * EXCLUDE (update_id, version_no, is_current), update_id AS last_update_id
FROM ticket_versions
WHERE is_current
