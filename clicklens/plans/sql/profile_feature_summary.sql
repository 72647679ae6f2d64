WITH enriched AS (
  SELECT article_id, session_id, age_seconds, referrer, clicked_at,
         CAST(year(click_date) AS INTEGER) AS year,
         CAST(month(click_date) AS INTEGER) AS month,
         CAST(day(click_date) AS INTEGER) AS day,
         CASE WHEN click_hour IS NULL THEN NULL
              WHEN click_hour = 0 THEN 'Night'
              WHEN click_hour < 12 THEN 'Morning'
              WHEN click_hour < 16 THEN 'AfterNoon'
              WHEN click_hour < 20 THEN 'Evening'
              ELSE 'Night' END AS daypart,
         CAST(channel = 'direct' AS INTEGER) AS is_direct,
         CAST(channel = 'internal' AS INTEGER) AS is_internal,
         CAST(channel = 'facebook' AS INTEGER) AS is_facebook,
         CAST(channel = 'external' AS INTEGER) AS is_external,
         channel
  FROM (
    SELECT c.article_id, c.session_id, c.age_seconds, c.referrer,
           a.published_at + c.age_seconds AS clicked_at,
           DATE '1970-01-01' + CAST(floor((a.published_at + c.age_seconds) / 86400.0) AS INTEGER) AS click_date,
           CAST(floor(((a.published_at + c.age_seconds)
                       - floor((a.published_at + c.age_seconds) / 86400.0) * 86400) / 3600.0) AS INTEGER) AS click_hour,
           CASE WHEN contains(c.referrer, 'www.nordavis.example') THEN 'internal'
              WHEN c.referrer = '.' THEN 'direct'
              WHEN contains(c.referrer, 'facebook') THEN 'facebook'
              ELSE 'external' END AS channel
    FROM click_log c JOIN article_reads a ON a.article_id = c.article_id
  ) t
), profiles AS (
  SELECT session_id, count(*) AS total_views,
         CAST(sum(is_facebook) AS BIGINT) AS facebook, CAST(sum(is_direct) AS BIGINT) AS direct,
         CAST(sum(is_internal) AS BIGINT) AS internal, CAST(sum(is_external) AS BIGINT) AS external
  FROM enriched GROUP BY session_id
)
SELECT 'total_views' AS feature, avg(CAST(total_views AS DOUBLE)) AS mean,
       CASE WHEN count(*) = 1 THEN 0.0 ELSE var_samp(CAST(total_views AS DOUBLE)) END AS variance,
       CAST(min(total_views) AS DOUBLE) AS min, CAST(max(total_views) AS DOUBLE) AS max,
       count(*) FILTER (WHERE total_views <> 0) AS nonzeros
FROM profiles
UNION ALL
SELECT 'facebook' AS feature, avg(CAST(facebook AS DOUBLE)) AS mean,
       CASE WHEN count(*) = 1 THEN 0.0 ELSE var_samp(CAST(facebook AS DOUBLE)) END AS variance,
       CAST(min(facebook) AS DOUBLE) AS min, CAST(max(facebook) AS DOUBLE) AS max,
       count(*) FILTER (WHERE facebook <> 0) AS nonzeros
FROM profiles
UNION ALL
SELECT 'direct' AS feature, avg(CAST(direct AS DOUBLE)) AS mean,
       CASE WHEN count(*) = 1 THEN 0.0 ELSE var_samp(CAST(direct AS DOUBLE)) END AS variance,
       CAST(min(direct) AS DOUBLE) AS min, CAST(max(direct) AS DOUBLE) AS max,
       count(*) FILTER (WHERE direct <> 0) AS nonzeros
FROM profiles
UNION ALL
SELECT 'internal' AS feature, avg(CAST(internal AS DOUBLE)) AS mean,
       CASE WHEN count(*) = 1 THEN 0.0 ELSE var_samp(CAST(internal AS DOUBLE)) END AS variance,
       CAST(min(internal) AS DOUBLE) AS min, CAST(max(internal) AS DOUBLE) AS max,
       count(*) FILTER (WHERE internal <> 0) AS nonzeros
FROM profiles
UNION ALL
SELECT 'external' AS feature, avg(CAST(external AS DOUBLE)) AS mean,
       CASE WHEN count(*) = 1 THEN 0.0 ELSE var_samp(CAST(external AS DOUBLE)) END AS variance,
       CAST(min(external) AS DOUBLE) AS min, CAST(max(external) AS DOUBLE) AS max,
       count(*) FILTER (WHERE external <> 0) AS nonzeros
FROM profiles
