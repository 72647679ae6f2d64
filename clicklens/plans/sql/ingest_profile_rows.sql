WITH parsed AS (
  SELECT file_name, line_no,
         list_transform(string_split(replace(replace(line, '[', ''), ']', ''), ','),
                        lambda p: CASE WHEN regexp_full_match(trim(p, ' ' || chr(9) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(p, ' ' || chr(9) || chr(13)) AS DOUBLE) END) AS v
  FROM profile_lines
  WHERE trim(line, ' ' || chr(9) || chr(13)) <> ''
)
SELECT file_name, line_no, v[1] AS total_views, v[2] AS facebook, v[3] AS direct,
       v[4] AS internal, v[5] AS external
FROM parsed
WHERE len(v) = 5 AND v[1] IS NOT NULL AND v[2] IS NOT NULL AND v[3] IS NOT NULL
  AND v[4] IS NOT NULL AND v[5] IS NOT NULL
