SELECT file_id, line_no, line, field_count, verdict AS reason,
       if(verdict = 'bad_number', malformed, NULL) AS bad_column
FROM {{checked_lines}}
WHERE verdict NOT IN ('good', 'header')
