SELECT
    row_no,
    file_name,
    row_no = min(row_no) OVER (PARTITION BY file_name) AS is_header,
    if(
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+'),
        [
            if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ],
        NULL
    ) AS fields
FROM csv_lines
WHERE line_text <> ''
