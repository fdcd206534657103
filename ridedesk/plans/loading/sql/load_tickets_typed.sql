-- uses: judged_lines
WITH parsed AS (
    SELECT line_id, fields, list_transform(fields[5:6], lambda f: CASE
        WHEN f LIKE '0000%' OR f LIKE '__/__/0000%' THEN NULL
        WHEN regexp_full_match(
            f, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?)?'
        ) THEN try_cast(f[:26] AS TIMESTAMP)
        WHEN regexp_full_match(f, '\d\d/\d\d/\d{4}( ([01]\d|2[0-3]):[0-5]\d)?')
            THEN try_strptime(f, ['%m/%d/%Y %H:%M', '%m/%d/%Y'])
    END) AS times
    FROM judged_lines
    WHERE source_table = 'support_tickets' AND verdict = 'loaded'
)
SELECT
    line_id,
    fields[1] AS ticket_id, fields[2] AS trip_id, fields[3] AS rider_id,
    fields[4] AS parent_ticket_id, times[1] AS opened_at, times[2] AS resolved_at,
    fields[7] AS issue_type, fields[8] AS channel, fields[9] AS priority, fields[10] AS status,
    fields[11] AS initial_agent_id,
    (list_count(fields[5:6]) - list_count(times))::INT AS unreadable_times
FROM parsed
