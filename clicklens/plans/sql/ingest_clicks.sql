WITH parsed AS (
  SELECT file_name, line_no,
         CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS BIGINT) END AS article_id,
         t[2] AS session_id,
         CASE WHEN regexp_full_match(t[3], '[+-]?[0-9]+') THEN TRY_CAST(t[3] AS BIGINT) END AS age_seconds,
         t[4] AS referrer,
         len(t) AS n
  FROM (SELECT file_name, line_no, regexp_extract_all(line, '\S+') AS t
        FROM click_lines
        WHERE line_no <> 1 AND trim(line, ' ' || chr(9) || chr(13)) <> '') x
)
SELECT file_name, line_no, article_id, session_id, age_seconds, referrer
FROM parsed
WHERE n >= 4 AND article_id IS NOT NULL AND age_seconds IS NOT NULL
