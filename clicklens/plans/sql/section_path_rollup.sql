WITH pairs AS (
  SELECT a.section, c.session_id, string_split(a.section, '/') AS parts
  FROM click_log c JOIN article_reads a ON a.article_id = c.article_id
  WHERE a.section IS NOT NULL AND a.section <> ''
), expanded AS (
  SELECT array_to_string(list_slice(parts, 1, k), '/') AS section_prefix, k AS depth, session_id
  FROM pairs, range(1, len(parts) + 1) r(k)
)
SELECT section_prefix, CAST(min(depth) AS INTEGER) AS depth, count(*) AS clicks,
       count(DISTINCT session_id) AS sessions
FROM expanded GROUP BY section_prefix
