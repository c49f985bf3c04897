-- Neighbours of each page in either direction, and how many pairs of them are neighbours too.
WITH parsed AS (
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
), edges AS (SELECT id AS src, unnest(targets) AS dst FROM graph),
pairs AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b
  FROM edges, total WHERE dst BETWEEN 1 AND n AND src <> dst
),
near AS (SELECT a AS id, b AS other FROM pairs UNION ALL SELECT b, a FROM pairs),
sizes AS (SELECT id, count(*) AS neighbours FROM near GROUP BY id),
corners AS (
  SELECT x.id, count(*) AS triangles
  FROM near x JOIN near y ON x.id = y.id AND x.other < y.other JOIN pairs ON a = x.other AND b = y.other
  GROUP BY x.id
)
SELECT id, coalesce(neighbours, 0) AS neighbours, coalesce(triangles, 0) AS triangles,
       CASE WHEN neighbours > 1 THEN coalesce(triangles, 0) / (neighbours * (neighbours - 1) / 2) END AS clustering
FROM titles LEFT JOIN sizes USING (id) LEFT JOIN corners USING (id)
