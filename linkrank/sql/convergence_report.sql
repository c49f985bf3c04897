-- Pages leaving and rank movement at each step of both variants.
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
variants(variant, beta) AS (VALUES ('untaxed', 1.0::DOUBLE), ('taxed', 0.85::DOUBLE)),
ranks(variant, beta, step, id, rank) AS (
  SELECT DISTINCT variant, beta, 0, id, 1.0::DOUBLE / n FROM graph, total, variants
  UNION ALL
  SELECT r.variant, r.beta, r.step + 1, e.dst, r.beta * sum(r.rank * e.weight) + (1 - r.beta) / n
  FROM ranks r JOIN edges e ON r.id = e.src
  JOIN ranks live ON live.id = e.dst AND live.variant = r.variant, total
  WHERE r.step < 26 GROUP BY r.variant, r.beta, r.step, e.dst, n
),
lines_per_page AS (SELECT id, count(*) AS lines FROM graph GROUP BY id),
moves AS (
  SELECT p.variant, p.step + 1 AS step, count(*) - count(c.id) AS pages_left,
         coalesce(max(abs(c.rank - p.rank)), 0) AS max_change, coalesce(sum(abs(c.rank - p.rank)), 0) AS total_change
  FROM ranks p LEFT JOIN ranks c ON c.variant = p.variant AND c.step = p.step + 1 AND c.id = p.id
  WHERE p.step < 26 GROUP BY p.variant, p.step
)
SELECT variant, step::INTEGER AS step, pages_left, max_change, total_change FROM moves
