-- uses: judged_lines
SELECT
    line_id, source_table, file_name, line_no, line,
    verdict AS reason,
    if(verdict = 'bad_value', misfit, NULL) AS bad_column
FROM judged_lines
WHERE verdict LIKE 'bad%'
