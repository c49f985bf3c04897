-- Blank titles and titles padded with characters up to U+0020.
WITH titles AS (SELECT row_number() OVER (ORDER BY file, line_no) AS id, value AS title FROM title_lines)
SELECT id, title,
       CASE WHEN regexp_full_match(title, '[\x00-\x20]*') THEN 'blank' ELSE 'padded' END AS issue
FROM titles
WHERE regexp_full_match(title, '[\x00-\x20]*') OR regexp_matches(title, '^[\x00-\x20]|[\x00-\x20]$')
