-- Titles shared by several pages.
WITH titles AS (SELECT row_number() OVER (ORDER BY file, line_no) AS id, value AS title FROM title_lines)
SELECT title, count(*) AS pages, min(id) AS first_id, max(id) AS last_id
FROM titles GROUP BY title HAVING count(*) >= 2
