-- uses: line_layouts, judged_lines
SELECT
    source_table AS table_name,
    count(*) FILTER (verdict = 'loaded') AS row_count,
    count(*) FILTER (verdict LIKE 'bad%') AS rejected_lines
FROM line_layouts LEFT JOIN judged_lines USING (source_table)
GROUP BY source_table
