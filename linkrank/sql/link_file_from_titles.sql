-- One link line per source of the title links that have a page, targets ascending.
WITH titles AS (SELECT row_number() OVER (ORDER BY file, line_no) AS id, value AS title FROM title_lines),
pages AS (SELECT title, min(id) AS dst FROM titles GROUP BY title)
SELECT src, src || ': ' || string_agg(dst, ' ' ORDER BY dst) AS value
FROM title_links JOIN pages ON title = target GROUP BY src
