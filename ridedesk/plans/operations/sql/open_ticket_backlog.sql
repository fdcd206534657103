WITH ticket_days AS (
    SELECT
        issue_type,
        opened_at::DATE AS opened,
        resolved_at::DATE AS resolved,
        unnest(generate_series(DATE '2026-01-01', DATE '2026-06-30', INTERVAL 1 DAY))::DATE
            AS report_date
    FROM support_tickets
    WHERE opened_at <= coalesce(resolved_at, opened_at)
)
SELECT
    issue_type,
    report_date,
    count(*) FILTER (opened = report_date) AS opened_tickets,
    count(*) FILTER (resolved = report_date) AS resolved_tickets,
    count(*) FILTER (opened <= report_date AND (resolved IS NULL OR resolved > report_date))
        AS backlog
FROM ticket_days
GROUP BY ALL
