-- Link line texts occurring more than once, with their earliest row.
SELECT value, count(*) AS copies,
       arg_min(file, (file, line_no)) AS first_file, arg_min(line_no, (file, line_no)) AS first_line_no
FROM link_lines GROUP BY value HAVING count(*) >= 2
