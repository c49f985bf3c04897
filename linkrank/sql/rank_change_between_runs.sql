-- The 100 titles that rose and the 100 that fell most between two saved rankings.
WITH lines AS (
  SELECT run, regexp_extract(value, '(?s)^\((.*),([^,]*)\)$', 1) AS title,
         CAST(regexp_extract(value, '(?s)^\((.*),([^,]*)\)$', 2) AS DOUBLE) AS rank
  FROM saved_rankings
),
best AS (SELECT run, title, max(rank) AS rank FROM lines GROUP BY run, title),
placed AS (SELECT *, rank() OVER (PARTITION BY run ORDER BY rank DESC) AS place FROM best),
moves AS (
  SELECT o.title, o.rank AS old_rank, n.rank AS new_rank, o.place AS old_place, n.place AS new_place,
         o.place - n.place AS change
  FROM placed o JOIN placed n USING (title) WHERE o.run = '2026-02-01' AND n.run = '2026-03-01'
),
listed AS (
  SELECT CASE WHEN change > 0 THEN 'rose' ELSE 'fell' END AS direction, *,
         row_number() OVER (PARTITION BY change > 0 ORDER BY abs(change) DESC, title)::INTEGER AS position
  FROM moves WHERE change <> 0
)
SELECT direction, position, title, old_rank, new_rank, old_place, new_place, change
FROM listed WHERE position <= 100
