WITH parsed AS (
  SELECT file_name, line_no,
         CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS BIGINT) END AS article_id,
         t[2] AS url,
         CASE WHEN regexp_full_match(t[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[3] AS DOUBLE) END AS avg_views,
         CASE WHEN regexp_full_match(t[4], '[+-]?[0-9]+') THEN TRY_CAST(t[4] AS INTEGER) END AS total_views,
         CASE WHEN regexp_full_match(t[5], '[+-]?[0-9]+') THEN TRY_CAST(t[5] AS INTEGER) END AS direct_views,
         CASE WHEN regexp_full_match(t[6], '[+-]?[0-9]+') THEN TRY_CAST(t[6] AS INTEGER) END AS internal_views,
         CASE WHEN regexp_full_match(t[7], '[+-]?[0-9]+') THEN TRY_CAST(t[7] AS INTEGER) END AS facebook_views,
         CASE WHEN regexp_full_match(t[8], '[+-]?[0-9]+') THEN TRY_CAST(t[8] AS INTEGER) END AS external_views,
         array_to_string(list_slice(t, 9, len(t) - 1), '') AS section,
         CASE WHEN len(t) >= 9 THEN CASE WHEN regexp_full_match(t[len(t)], '[+-]?[0-9]+') THEN TRY_CAST(t[len(t)] AS BIGINT) END END AS published_at,
         len(t) AS n
  FROM (SELECT file_name, line_no, regexp_extract_all(line, '\S+') AS t
        FROM article_lines
        WHERE line_no <> 1 AND trim(line, ' ' || chr(9) || chr(13)) <> '') x
), good AS (
  SELECT * FROM parsed
  WHERE n >= 9 AND article_id IS NOT NULL AND avg_views IS NOT NULL AND total_views IS NOT NULL
    AND direct_views IS NOT NULL AND internal_views IS NOT NULL AND facebook_views IS NOT NULL
    AND external_views IS NOT NULL AND published_at IS NOT NULL
), latest AS (
  SELECT article_id, published_at
  FROM (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY file_name DESC, line_no DESC) AS rn
        FROM good) g
  WHERE rn = 1
), cparsed AS (
  SELECT file_name, received_at,
         CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS BIGINT) END AS article_id,
         CASE WHEN regexp_full_match(t[3], '[+-]?[0-9]+') THEN TRY_CAST(t[3] AS BIGINT) END AS age_seconds,
         len(t) AS n
  FROM (SELECT file_name, line_no, received_at, regexp_extract_all(line, '\S+') AS t
        FROM click_lines
        WHERE line_no <> 1 AND trim(line, ' ' || chr(9) || chr(13)) <> '') x
), timed AS (
  SELECT c.file_name, l.published_at + c.age_seconds AS clicked_at, epoch(c.received_at) AS received
  FROM cparsed c JOIN latest l ON c.article_id = l.article_id
  WHERE c.n >= 4 AND c.article_id IS NOT NULL AND c.age_seconds IS NOT NULL
)
SELECT CAST(floor(received / 86400.0) - floor(clicked_at / 86400.0) AS INTEGER) AS delay_days,
       count(*) AS lines, count(DISTINCT file_name) AS files
FROM timed WHERE clicked_at IS NOT NULL AND received IS NOT NULL
GROUP BY 1
