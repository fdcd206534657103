-- uses: judged_lines
SELECT
    source_table,
    file_name,
    count(*) FILTER (verdict = 'skipped') AS skipped_lines,
    count(*) FILTER (verdict LIKE 'bad%') AS rejected_lines,
    count(*) FILTER (verdict = 'loaded') AS loaded_rows
FROM judged_lines
GROUP BY ALL
