-- Valid link lines parsed into a source and its target list.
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
)
SELECT file, line_no, src, targets FROM classified WHERE reason IS NULL
