-- 26 steps of the live-set PageRank iteration (damping 0.85), as a recursive query.
WITH RECURSIVE parsed AS (
  SELECT file, line_no, value,
         strpos(value, ':') > 0 AS has_colon,
         CASE WHEN regexp_full_match(split_part(value, ':', 1), '[+-]?[0-9]+')
              THEN TRY_CAST(split_part(value, ':', 1) AS BIGINT) END AS src,
         regexp_replace(regexp_extract(value, '^[^:]*:([^:]*)', 1),
                        '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS field
  FROM link_lines
),
tokens AS (
  SELECT *, list_transform(regexp_split_to_array(field, '[ \t\n\x0B\f\r]+'),
                           lambda t: CASE WHEN regexp_full_match(t, '[+-]?[0-9]+')
                                     THEN TRY_CAST(t AS BIGINT) END) AS targets
  FROM parsed
),
classified AS (
  SELECT file, line_no, value, src, targets,
         CASE WHEN NOT has_colon THEN 'no_colon'
              WHEN src IS NULL THEN 'bad_source'
              WHEN field = '' THEN 'no_targets'
              WHEN list_count(targets) < len(targets) THEN 'bad_target' END AS reason
  FROM tokens
),
total AS (SELECT count(*) AS n FROM title_lines),
titles AS (SELECT row_number() OVER (ORDER BY file, line_no) AS id, value AS title FROM title_lines),
graph AS (
  SELECT src AS id, targets, file, line_no
  FROM classified, total WHERE reason IS NULL AND src BETWEEN 1 AND n
),
edges AS (SELECT id AS src, unnest(targets) AS dst, 1.0::DOUBLE / len(targets) AS weight FROM graph),
ranks(step, id, rank) AS (
  SELECT DISTINCT 0, id, 1.0::DOUBLE / n FROM graph, total
  UNION ALL
  SELECT r.step + 1, e.dst, 0.85::DOUBLE * sum(r.rank * e.weight) + (1 - 0.85::DOUBLE) / n
  FROM ranks r JOIN edges e ON r.id = e.src JOIN ranks live ON live.id = e.dst, total
  WHERE r.step < 26 GROUP BY r.step, e.dst, n
)
SELECT id, rank FROM ranks WHERE step = 26
