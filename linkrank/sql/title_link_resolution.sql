-- Each title link with the smallest id of the pages that have that title.
WITH titles AS (SELECT row_number() OVER (ORDER BY file, line_no) AS id, value AS title FROM title_lines),
pages AS (SELECT title, min(id) AS dst FROM titles GROUP BY title)
SELECT src, target, dst FROM title_links LEFT JOIN pages ON title = target
