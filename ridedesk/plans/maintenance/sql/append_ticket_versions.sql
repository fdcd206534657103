-- uses: ticket_versions
SELECT * EXCLUDE update_id FROM ticket_versions
