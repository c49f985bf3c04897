-- N: the number of title lines.
SELECT count(*) AS n FROM title_lines
