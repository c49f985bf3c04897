-- Page ids: 1-based positions of title lines in (file, line_no) order.
SELECT row_number() OVER (ORDER BY file, line_no) AS id, value AS title FROM title_lines
