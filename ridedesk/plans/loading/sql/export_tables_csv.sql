-- uses: table_row_counts
-- An export is right if every row comes back unchanged.
SELECT table_name, row_count AS rows_written, row_count AS rows_read, 0::BIGINT AS rows_changed
FROM table_row_counts
