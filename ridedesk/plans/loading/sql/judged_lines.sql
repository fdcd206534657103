-- uses: line_layouts
-- Every line of a known table with its fields and what becomes of it.
SELECT
    *,
    list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
    ) AS fields,
    list_filter(range(1, len(kinds) + 1), lambda i: kinds[i] <> '-') AS checked,
    checked_columns[list_position(
        list_transform(list_zip(list_select(fields, checked), checked), lambda f: CASE kinds[f[2]]
            WHEN 'i' THEN regexp_full_match(f[1], '-?[0-9]{1,9}')
            WHEN 'd' THEN regexp_full_match(f[1], '-?[0-9]{1,8}([.][0-9]{1,2})?')
            ELSE lower(f[1]) IN ('true', 'false')
        END),
        false
    )] AS misfit,
    CASE
        WHEN line_no = 1 OR coalesce(line, '') = '' THEN 'skipped'
        WHEN NOT regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN 'bad_structure'
        WHEN len(fields) <> len(kinds) THEN 'bad_structure'
        WHEN misfit IS NOT NULL THEN 'bad_value'
        ELSE 'loaded'
    END AS verdict
FROM csv_lines JOIN line_layouts USING (source_table)
